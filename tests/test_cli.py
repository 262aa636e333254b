"""Tests for the CLI and scratch table storage."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from featuresweep import cli
from featuresweep.sources import workspace


@pytest.fixture(autouse=True)
def running_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda name: spark)


def test_every_job_has_help(capsys):
    for args in [[], *([name] for name in cli.discover_jobs())]:
        with pytest.raises(SystemExit, match="0"):
            cli.main([*args, "--help"])
    assert "cross-validate 16 candidates" in " ".join(capsys.readouterr().out.split())


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    for file in workspace.materialize(spark.range(3)).inputFiles():
        assert spark.conf.get("spark.checkpoint.dir") in file


def test_scratch_scope_removes_only_its_own_tables(spark, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_df = workspace.materialize(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    with workspace.scratch_scope(spark):
        output_df = workspace.write_table(
            workspace.materialize(existing_df), str(tmp_path / "kept")
        )
        assert set(checkpoint_dir.iterdir()) > paths_before
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert existing_df.count() == output_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))
