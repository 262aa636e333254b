"""Data quality checks for missing values and unmatched keys in the input tables."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from featuresweep.sources.tables import Tables

COLUMN_PROFILE_SCHEMA = (
    "inferred_type string, n_rows bigint, null_cells bigint, distinct_values bigint, "
    "max_integer bigint"
)


def run_input_checks(tables: Tables) -> DataFrame:
    """Return ``check_name``, ``total_rows`` and ``bad_rows`` per check. Null keys never match."""
    train = tables["gender_age_train"]
    events = tables["device_events"]
    app_events = tables["app_events"]
    app_labels = tables["app_labels"]
    device_counts = _count_rows_per_key(
        "device_id",
        train=train,
        test=tables["gender_age_test"],
        phones=tables["phone_brand_device_model"],
        events=events,
    )
    checks = [
        _aggregate_checks(train, train_no_group=("1", "int(demo_group IS NULL)")),
        _aggregate_checks(events, event_no_time=("1", "int(event_time IS NULL)")),
        _aggregate_checks(
            device_counts,
            train_also_test=(
                "train",
                f"train - {_unmatched_count_sql('train', 'test')}",
            ),
            train_no_phone=("train", _unmatched_count_sql("train", "phones")),
            test_no_phone=("test", _unmatched_count_sql("test", "phones")),
            phone_repeated=("phones", "IF(key IS NULL, 0, greatest(phones - 1, 0))"),
            event_no_device=("events", "IF(key IS NULL, events, 0)"),
            event_outside_cohorts=(
                "events",
                "IF(key IS NULL OR train + test > 0, 0, events)",
            ),
        ),
        _aggregate_checks(
            _count_rows_per_key("event_id", uses=app_events, events=events),
            app_event_orphan=("uses", _unmatched_count_sql("uses", "events")),
        ),
        _aggregate_checks(
            _count_rows_per_key(
                "app_id", uses=app_events, labels=app_labels.dropna(subset="label_id")
            ),
            app_event_unlabelled=("uses", _unmatched_count_sql("uses", "labels")),
        ),
        _aggregate_checks(
            _count_rows_per_key(
                "label_id", labels=app_labels, categories=tables["label_categories"]
            ),
            label_no_category=("labels", _unmatched_count_sql("labels", "categories")),
        ),
    ]
    return reduce(DataFrame.union, checks)


def _count_rows_per_key(key: str, **dfs: DataFrame) -> DataFrame:
    """Count each DataFrame's rows per ``key``.

    This avoids joins: skewed and null keys are reduced to one row per task before the shuffle.
    """
    tagged_dfs = [
        df.selectExpr(f"{key} AS key", f"{tag} AS tag")
        for tag, df in enumerate(dfs.values())
    ]
    counts = [expr(f"count_if(tag = {tag}) AS {name}") for tag, name in enumerate(dfs)]
    return reduce(DataFrame.union, tagged_dfs).groupBy("key").agg(*counts)


def _unmatched_count_sql(left_count: str, right_count: str) -> str:
    return f"IF(key IS NULL OR {right_count} = 0, {left_count}, 0)"


def _aggregate_checks(df: DataFrame, **checks: tuple[str, str]) -> DataFrame:
    """Sum each check's (total rows, bad rows) expressions in a single pass."""
    check_structs = ", ".join(
        f"struct('{name}' AS check_name, coalesce(sum({total_expr}), 0) AS total_rows, "
        f"coalesce(sum({bad_expr}), 0) AS bad_rows)"
        for name, (total_expr, bad_expr) in checks.items()
    )
    return df.selectExpr(f"array({check_structs}) AS checks").selectExpr(
        "inline(checks)"
    )


def compute_column_profiles(df: DataFrame) -> list[tuple]:
    """Return one ``COLUMN_PROFILE_SCHEMA`` tuple per column, in order. Distinct counts are exact."""
    dtypes = [dtype for _, dtype in df.dtypes]
    renamed_df = df.toDF(*[f"c{i}" for i in range(len(dtypes))])
    # Adding zero normalizes -0.0 to 0.0, so they count as one distinct value.
    cast_exprs = [
        f"string(c{i}{' + 0' if dtype == 'double' else ''})"
        for i, dtype in enumerate(dtypes)
    ]
    cells_df = renamed_df.selectExpr(
        f"posexplode(array({', '.join(cast_exprs)})) AS (place, value)"
    )
    stats_df = (
        cells_df.groupBy("place", "value")
        .count()
        .groupBy("place")
        .agg(
            F.sum("count"),
            expr("sum(IF(value IS NULL, count, 0))"),
            count("value"),
            F.max(
                when(lit(dtypes)[col("place")] == "bigint", col("value").cast("bigint"))
            ),
        )
    )
    stats_by_index = {i: stats for i, *stats in stats_df.collect()}
    return [
        (dtype, *stats_by_index.get(i, (0, 0, 0, None)))
        for i, dtype in enumerate(dtypes)
    ]
