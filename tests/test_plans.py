"""Tests that physical plans keep the properties needed to scale to large tables."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from featuresweep.operators import links
from featuresweep.session import FORCE_SKEW_JOIN_CONF
from featuresweep.sources.tables import read_table
from tests.statements import JOBS, assert_matches_sql
from tests.tables import edge_case_tables, write_tables


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plans(spark, odd_dir, configure, monkeypatch):
    """Provide a job runner that returns the physical plans of the job's writes and final result."""
    write_plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        write_plans.append(get_executed_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    def run_job(job_name):
        result_df = JOBS[job_name](spark, odd_dir)
        return "\n".join([*write_plans, get_executed_plan(result_df)])

    configure({"spark.sql.maxMetadataStringLength": "1000"})
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return run_job


@pytest.mark.parametrize(
    "name",
    [
        "design_matrix",
        "word_features",
        "stratified_folds",
        "fold_auc",
        "write_sweep_report",
    ],
)
def test_plans_avoid_python_udfs_cross_joins_and_single_partitions(
    plans, as_if_large, name
):
    assert not re.findall(
        "EvalPython|InArrow|Cartesian|NestedLoop|SinglePartition", plans(name)
    )


def test_design_matrix_scans_app_events_once_and_prunes_columns(plans):
    plan = plans("design_matrix")
    assert plan.count("app_events.parquet") == 1
    assert "received_at" not in plan


def test_incremental_refresh_pushes_down_filters_to_both_scans(plans):
    filters = " ".join(
        re.findall(r"PushedFilters: \[.*?\]", plans("incremental_feature_refresh"))
    )
    assert (
        "LessThanOrEqual(received_at" in filters
        and "LessThanOrEqual(event_id" in filters
    )


def test_skew_join_splits_hot_key_with_default_session_config(spark, tmp_path):
    input_dir = write_tables(tmp_path, edge_case_tables())
    for _ in range(4):
        write_tables(input_dir, {"app_events": [(3, app) for app in range(5000)]})
    session = spark.newSession()
    session.conf.unset(FORCE_SKEW_JOIN_CONF)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    pairs_df = JOBS["device_app_pairs"](session, input_dir)
    assert_matches_sql("device_app_pairs", pairs_df, input_dir)
    assert "skew=true" in get_executed_plan(pairs_df)


def test_read_table_does_not_modify_session_config(spark, odd_dir):
    session = spark.newSession()
    session.conf.unset(FORCE_SKEW_JOIN_CONF)
    read_table(session, odd_dir, "app_events")
    assert session.conf.get(FORCE_SKEW_JOIN_CONF, None) is None


def test_plans_filter_out_unused_rows(plans, as_if_large):
    assert re.search(r"Not\(EqualTo\(kind,week_hour\)\)", plans("design_matrix"))
    assert "LeftSemi" in plans("approx_label_reach")


def test_auc_avoids_range_partitioning(plans):
    plan = plans("fold_auc")
    assert "rangepartitioning" not in plan and plan.count("Exchange") == 4


@pytest.mark.parametrize("name", ["bayes_sweep"])
def test_learners_avoid_cross_joins_and_single_partitions(plans, as_if_large, name):
    assert not re.findall("Cartesian|NestedLoop|SinglePartition", plans(name))


def get_shuffle_partition_counts(
    spark, tmp_path, monkeypatch, job_name: str
) -> set[int]:
    """Verify a job on 400 app events, 20 per task, and return its final plan's partition counts."""
    monkeypatch.setattr(links, "USES_PER_TASK", 20)
    tables = edge_case_tables()
    app_events = [
        (event[0], app % 7)
        for event in tables["device_events"][:40]
        for app in range(10)
    ]
    input_dir = write_tables(tmp_path, tables | {"app_events": app_events})
    result_df = JOBS[job_name](spark.newSession(), input_dir)
    counts = re.findall(
        r"Exchange hashpartitioning\(.*?, (\d+)\)", get_executed_plan(result_df)
    )
    assert_matches_sql(job_name, result_df, input_dir)
    return set(map(int, counts))


def test_pair_join_and_aggregation_partitions_scale_with_row_count(
    spark, tmp_path, monkeypatch
):
    assert get_shuffle_partition_counts(
        spark, tmp_path, monkeypatch, "device_app_pairs"
    ) == {10, 20}


def test_incremental_merge_partitions_scale_with_row_count(
    spark, tmp_path, monkeypatch
):
    counts = get_shuffle_partition_counts(
        spark, tmp_path, monkeypatch, "incremental_feature_refresh"
    )
    assert min(counts) > int(spark.conf.get("spark.sql.shuffle.partitions"))
