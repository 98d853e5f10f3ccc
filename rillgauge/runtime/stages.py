"""Completion markers that let a long-running job resume after an interruption."""

import hashlib
import logging
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from rillgauge.runtime import folders

log = logging.getLogger(__name__)


def run_stage(
    spark: SparkSession,
    folder: str,
    input_fingerprint: str,
    build: Callable[[str], object],
) -> str:
    """Call ``build(folder)``, unless the last attempt completed with the same ``input_fingerprint``.

    Returns an ID for this build of the stage. Include it in the ``input_fingerprint`` of downstream stages so
    that they rerun whenever this one does. Each attempt writes a start marker and a completion marker, so
    partially overwritten output is never treated as complete.
    """
    attempts_dir = folders.join(folder, "_attempts")
    markers = folders.list_names(spark, attempts_dir)
    done_tag = f"done-{hashlib.sha256(input_fingerprint.encode()).hexdigest()[:16]}"
    if markers and markers[-1].split(".")[1] == done_tag:
        log.info("%s is complete; skipping it", folder)
        return markers[-1]

    folders.create_marker(
        spark, folders.join(attempts_dir, f"{len(markers):06d}.started")
    )
    build(folder)
    done_marker = f"{len(markers) + 1:06d}.{done_tag}.{uuid.uuid4().hex}"
    folders.create_marker(spark, folders.join(attempts_dir, done_marker))
    return done_marker
