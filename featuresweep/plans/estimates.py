"""Jobs that profile the inputs with fixed-size sketches before features are built."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    expr,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from featuresweep.functions.calendar import week_hour
from featuresweep.operators import links
from featuresweep.operators.joins import lookup_join
from featuresweep.session import job
from featuresweep.sources.tables import TableFolder

# Theta sketches are exact up to 2 ** SKETCH_BITS distinct values and have a standard error of 0.8%
# beyond that. Row order and duplicates do not affect the estimates.
SKETCH_BITS = 14
PERCENTS = (10, 25, 50, 75, 90, 95, 99)

_KEY_COLUMNS = {
    "app": ("app_events", "app_id"),
    "device": ("device_events", "device_id"),
    "label": ("app_labels", "label_id"),
}


@job
def approx_matrix_size(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct counts of apps, labels, devices, device-slot pairs and device-app pairs.

    These indicate the width and density of the matrix without shuffling by those keys.
    """
    tables = TableFolder(spark, input_dir)
    events_df = tables["device_events"].filter("device_id IS NOT NULL")
    timestamped_df = events_df.filter("event_time IS NOT NULL")
    measures = {
        "apps": tables["app_events"].select("app_id"),
        "labels": tables["app_labels"].select("label_id"),
        "active_devices": events_df.select("device_id"),
        "device_slots": timestamped_df.select(
            xxhash64("device_id", week_hour("event_time"))
        ),
        "device_apps": links.get_device_app_uses(tables).select(
            xxhash64("device_id", "app_id")
        ),
    }
    estimate_expr = (
        f"theta_sketch_estimate(theta_sketch_agg(id, {SKETCH_BITS})) AS estimate"
    )
    estimate_dfs = [
        df.toDF("id").selectExpr(f"'{name}' AS measure", estimate_expr)
        for name, df in measures.items()
    ]
    return reduce(DataFrame.union, estimate_dfs)


@job
def approx_label_reach(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the distinct device count per label by merging per-app device sketches.

    Labels that cover almost every device, or almost none, make poor features.
    """
    tables = TableFolder(spark, input_dir)
    catalogue_df = links.app_labels(tables)
    labelled_events_df = tables["app_events"].join(
        tables["app_labels"].dropna(), "app_id", "left_semi"
    )
    usage_df = links.app_uses(
        tables["device_events"].filter("device_id IS NOT NULL"), labelled_events_df
    )
    sketches_df = usage_df.groupBy("app_id").agg(
        theta_sketch_agg("device_id", SKETCH_BITS).alias("seen")
    )
    n_devices = theta_sketch_estimate(theta_union_agg("seen", SKETCH_BITS))
    return (
        lookup_join(catalogue_df, sketches_df, "app_id")
        .groupBy("label_id")
        .agg(n_devices.alias("devices"))
    )


@job
def approx_activity_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate quantiles of per-device event and app counts, with at most 0.01% rank error.

    These show the skew in feature row sizes. Every device with at least one event is included.
    """
    tables = TableFolder(spark, input_dir)
    events_df = tables["device_events"].filter("device_id IS NOT NULL")
    activity_df = (
        events_df.selectExpr("device_id", "true AS is_event")
        .union(links.device_apps(tables).selectExpr("device_id", "false"))
        .groupBy("device_id")
        .agg(
            expr("count_if(is_event) AS events"), expr("count_if(NOT is_event) AS apps")
        )
    )
    measures = ["events", "apps"]
    levels = [percent / 100 for percent in PERCENTS]
    quantiles = [
        percentile_approx(name, levels, 10_000).alias(name) for name in measures
    ]
    return (
        activity_df.agg(count("*").alias("devices"), *quantiles)
        .unpivot("devices", measures, "measure", "quantiles")
        .selectExpr("measure", "devices", "posexplode(quantiles) AS (place, quantile)")
        .selectExpr(
            "measure", f"array{PERCENTS}[place] AS percent", "devices", "quantile"
        )
    )


@job
def approx_hot_keys(
    spark: SparkSession, input_dir: str, share: float = 0.01
) -> DataFrame:
    """Find the apps, devices and labels that account for at least ``share`` of their table's rows.

    A frequent-items sketch avoids a shuffle by key. It is sized to keep the error below
    ``0.1 * share``, so a threshold of ``0.75 * share`` reports every hot key and no key below
    ``0.5 * share``.
    """
    tables = TableFolder(spark, input_dir)
    top_k = round(2 / share)
    max_items_tracked = round(40 / share)
    sketch_dfs = [
        tables[table]
        .filter(f"{key} IS NOT NULL")
        .selectExpr(
            f"'{source}' AS source",
            f"approx_top_k({key}, {top_k}, {max_items_tracked}) AS top",
            "count(*) AS total_rows",
        )
        for source, (table, key) in _KEY_COLUMNS.items()
    ]
    key_counts_df = reduce(DataFrame.union, sketch_dfs).selectExpr(
        "source", "inline(top) AS (key_id, estimated_rows)", "total_rows"
    )
    return key_counts_df.filter(
        col("estimated_rows") >= col("total_rows") * share * 0.75
    )
