"""Tests that persisted results are independent of input batching and job interruptions."""

from datetime import datetime
from itertools import filterfalse
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from featuresweep.operators.joins import filter_by_key_ranges
from featuresweep.sources import stored
from featuresweep.sources.stored import UpsertTable, StoredTable
from featuresweep.sources.tables import create_literal_dataframe
from tests.compare import assert_same_rows
from tests.statements import JOBS, assert_matches_sql
from tests.tables import edge_case_tables, write_tables

STREAMING_INPUTS = {
    "stream_event_ingest": ["event_lines"],
    "stream_first_phone": ["phone_brand_device_model"],
    "stream_time_features": ["device_events"],
    "stream_hourly_activity": ["device_events"],
    "stream_device_labels": ["device_events", "app_events"],
    "stream_sweep_leaderboard": ["fit_log"],
    "stream_score_devices": ["gender_age_test"],
}
NOON = datetime(2024, 3, 4, 12)
INITIAL_LOAD_FILTERS = {
    "incremental_feature_refresh": ("device_events", lambda row: row[3] < NOON),
    "extend_app_vocabulary": (
        "device_events",
        lambda row: row[3] < datetime(2024, 3, 5),
    ),
    "merge_event_feed": ("event_lines", lambda row: row[0] % 2),
    "log_run_metrics": ("search_spaces", lambda row: row[0] == 1),
}


@pytest.mark.parametrize("name", INITIAL_LOAD_FILTERS)
def test_incremental_job_processes_new_rows_and_is_idempotent(
    spark, tmp_path, side_by_side, name
):
    def check_job(name):
        table, in_initial_load = INITIAL_LOAD_FILTERS[name]
        tables = edge_case_tables()
        output_dir = str(tmp_path / name / "output")
        rows = tables.pop(table)
        input_dir = write_tables(tmp_path / name / "input", tables)
        for batch in (
            filter(in_initial_load, rows),
            filterfalse(in_initial_load, rows),
            [],
        ):
            write_tables(input_dir, {table: list(batch)})
            assert_matches_sql(
                name, JOBS[name](spark, input_dir, output_dir), input_dir
            )

    side_by_side(check_job)


def test_vocabulary_does_not_silently_drop_late_same_day_events(spark, tmp_path):
    noon_event = (1, None, None, NOON)
    evening_event = (2, None, None, NOON.replace(hour=20))
    tables = {"device_events": [noon_event], "app_events": [(1, 7), (2, 5), (2, 7)]}
    input_dir = write_tables(tmp_path / "input", tables)
    output_dir = str(tmp_path / "output")
    extend_vocab = JOBS["extend_app_vocabulary"]
    assert (
        extend_vocab(spark, input_dir, output_dir, through_day="2024-03-03").count()
        == 0
    )
    assert extend_vocab(spark, input_dir, output_dir).count() == 1

    write_tables(input_dir, {"device_events": [evening_event]})
    with pytest.raises(ValueError, match="coded before all its apps had arrived"):
        extend_vocab(spark, input_dir, output_dir)
    codes_df = extend_vocab(spark, input_dir, output_dir, split_days=True).select(
        "app_id", "code"
    )
    assert_same_rows(codes_df.collect(), [(7, 0), (5, 1)])

    write_tables(input_dir, {"device_events": [(3, None, None, NOON)]})
    with pytest.raises(ValueError, match="appeared only after"):
        extend_vocab(spark, input_dir, output_dir)


def test_new_device_is_scored_using_events_from_same_batch(spark, tmp_path):
    tables = edge_case_tables()
    output_dir = str(tmp_path / "output")
    input_dir = write_tables(tmp_path / "input", tables)
    original = (
        JOBS["stream_score_devices"](spark, input_dir, output_dir)
        .sort(desc("features"))
        .first()
    )

    events = {
        row[0]: row for row in tables["device_events"] if row[1] == original.device_id
    }
    phones = [
        row
        for row in tables["phone_brand_device_model"]
        if row[1] == original.device_id
    ]
    clone_tables = {
        "gender_age_test": [(77, 1)],
        "phone_brand_device_model": [
            (row_no + 1, 77, *phone) for row_no, _, *phone in phones
        ],
        "device_events": [
            (n + 5000, 77, *timestamps) for n, _, *timestamps in events.values()
        ],
        "app_events": [
            (n + 5000, app) for n, app in tables["app_events"] if n in events
        ],
    }
    scored_df = JOBS["stream_score_devices"](
        spark, write_tables(input_dir, clone_tables), output_dir
    )
    assert_same_rows(
        scored_df.filter("device_id = 77").collect(), [(77, *original[1:])]
    )


def test_small_batches_do_not_repeatedly_rewrite_pending_apps(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "MERGED_LOADS", 3)
    tables = {
        "app_labels": [(1, 9)],
        "app_events": [(event, 1) for event in range(1000)],
    }
    input_dir = write_tables(tmp_path / "input", tables)
    output_dir = tmp_path / "output"
    for n in range(6):
        write_tables(
            input_dir,
            {"device_events": [(100 * n, n, None, NOON)], "app_events": [(~n, 1)]},
        )
        assert (
            JOBS["stream_device_labels"](spark, input_dir, str(output_dir)).count()
            == n + 1
        )
    row_counts = [
        pq.read_table(output_dir / "waiting_apps" / f"load_no={n}").num_rows
        for n in range(6)
    ]
    assert row_counts == [1000, 1, 1000, 1, 1, 3]
    pending_table = StoredTable(
        spark, str(output_dir / "waiting_apps"), "event_id bigint, app_id bigint"
    )
    assert [load_dir[-1] for load_dir in pending_table.superseded()] == list("0134")


def test_outlier_key_does_not_cause_full_table_scan(spark, tmp_path, configure):
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    spark.range(1_000_000).write.parquet(str(tmp_path / "history"))
    keys_df = spark.range(999_900, 1_000_000).union(spark.range(7, 8))
    filtered_df = filter_by_key_ranges(
        spark.read.parquet(str(tmp_path / "history")), keys_df, "id"
    )
    assert filtered_df.count() == 101
    assert (
        "LessThanOrEqual(id,7)"
        in filtered_df._jdf.queryExecution().executedPlan().toString()
    )


def test_uncommitted_load_is_not_visible_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    table = StoredTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(2), "first")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(
            stored, "create_marker", Mock(side_effect=OSError("made-up crash"))
        )
        table.replace(spark.range(10), "second")
    assert table.read().count() == 2
    table.append(spark.range(3), "second")
    table.append(spark.range(3), "second")
    assert (table.loads(), table.read().count()) == (["first", "second"], 5)


@pytest.mark.parametrize(
    "merge, expected", [(None, [1, 2, 3, 4, 4]), ({"n": F.sum}, [1, 3, 5, 7, 4])]
)
def test_compaction_preserves_upserts(spark, tmp_path, merge, expected):
    table = UpsertTable(
        spark, str(tmp_path), "id int, n bigint", ["id"], merge, compact_every=2
    )
    for n in range(1, 5):
        table.upsert(
            create_literal_dataframe(spark, [(n - 1, n), (n, n)], table.schema),
            f"load-{n}",
        )
    assert sorted(table.read().collect()) == list(enumerate(expected))
    assert not any("load_no=0" in file for file in table.read().inputFiles())
