"""Registry of jobs, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from rillgauge.plans import (
    audits,
    chemistry,
    climatology,
    geography,
    ingestion,
    maintenance,
    outliers,
    overview,
    preparation,
    rebuild,
    time_series,
    transforms,
)
from rillgauge.streaming import jobs as streams

MODULES = (
    rebuild,
    ingestion,
    preparation,
    climatology,
    audits,
    overview,
    outliers,
    transforms,
    time_series,
    chemistry,
    geography,
    maintenance,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in MODULES for name in module.__all__
}
