"""Tests for the CLI, the shared checkpoint directory and concurrent Spark actions."""

import os
import re
import subprocess
import sys
from pathlib import Path
from unittest.mock import Mock

import pytest

from rillgauge import cli
from rillgauge.catalogue import JOBS
from rillgauge.runtime.actions import run_together
from rillgauge.runtime.scratch import materialise, get_shared_folder, temporary_tables
from tests.support import SimulatedFailure, read_published_rows, stop


def test_materialise_writes_to_configured_checkpoint_dir(spark):
    files = materialise(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_temporary_tables_deletes_only_unretained_tables_created_in_scope(spark):
    outer_df = materialise(spark.range(3))
    with temporary_tables() as retain:
        (temp_df,) = run_together(spark, lambda: materialise(outer_df))
        retained_df = retain(materialise(temp_df))
        paths = [
            Path(df.inputFiles()[0].removeprefix("file://"))
            for df in (outer_df, temp_df, retained_df)
        ]
    assert [path.exists() for path in paths] == [True, False, True]


def test_cluster_without_checkpoint_dir_raises():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


def test_concurrent_actions_inherit_local_properties_and_all_finish_before_raising(
    spark,
):
    sc, results = spark.sparkContext, []
    sc.setLocalProperty("test.owner", "caller")
    assert run_together(
        spark, lambda: 1, lambda: sc.getLocalProperty("test.owner")
    ) == [1, "caller"]
    with pytest.raises(SimulatedFailure):
        run_together(spark, stop, lambda: results.append(spark.range(5).count()))
    assert results == [5]


def test_every_job_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text("utf-8")
    assert re.findall("^### (.*)$", job_docs, re.MULTILINE) == list(JOBS)


def test_job_that_writes_files_requires_output_option(capsys):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["monthly_climatology", "--data", "anywhere"])
    assert "--output" in capsys.readouterr().err


def test_job_parameters_are_exposed_as_cli_options(spark, tiny_data, tmp_path):
    options = [
        "--data",
        tiny_data,
        "--rows",
        "2",
        "--result",
        str(tmp_path),
        "--format",
        "csv",
    ]
    cli.run(spark, cli.build_parser().parse_args(["preview_observations", *options]))
    assert [
        row[0] for row in read_published_rows(tmp_path / "preview_observations")
    ] == ["1", "2"]


def test_cli_runs_without_package_on_worker_path_and_cleans_up_temp_files(
    tiny_data, tmp_path
):
    package_root = str(Path(cli.__file__).parents[1])
    launch_script = f"import sys; sys.path.append({package_root!r}); from rillgauge.cli import main; main()"
    options = [
        "--data",
        tiny_data,
        "--master",
        "local[2]",
        "--result",
        "fits",
        "--format",
        "csv",
    ]
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    command = [sys.executable, "-c", launch_script, "fit_boxcox", *options]
    subprocess.run(
        command,
        cwd=tmp_path,
        env=env | {"TMPDIR": str(tmp_path)},
        check=True,
        timeout=300,
    )
    assert "pH" in [
        row[0] for row in read_published_rows(tmp_path / "fits" / "fit_boxcox")
    ]
    assert not list(tmp_path.rglob("*.parquet"))
