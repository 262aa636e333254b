"""Join devices to their phones, apps, labels, categories and category words."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, count, explode, expr, min_by, struct

from featuresweep.functions.calendar import week_hour
from featuresweep.functions.text import normalize_category, words
from featuresweep.operators.joins import lookup_join
from featuresweep.session import ensure_min_shuffle_partitions
from featuresweep.sources.tables import Tables

# Target number of app uses per task when counting distinct events in memory.
USES_PER_TASK = 250_000


def first_row_per_key(
    df: DataFrame, key: str, order_by: str, *agg_exprs: Column
) -> DataFrame:
    """Return the first row for each non-null key, with optional aggregates over all its rows.

    Using an aggregation reduces skewed keys before the shuffle and also supports streaming.
    """
    value_struct = struct(*[name for name in df.columns if name != key])
    grouped = df.dropna(subset=key).groupBy(key)
    first_rows_df = grouped.agg(
        min_by(value_struct, order_by).alias("_first"), *agg_exprs
    )
    return first_rows_df.select(key, "_first.*", *first_rows_df.columns[2:])


def get_first_phones(phones_df: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Return each device's first phone record in file order, even if it contains nulls."""
    return first_row_per_key(phones_df, "device_id", "file_pos", *agg_exprs)


def of_devices(tables: Tables, devices: DataFrame) -> Tables:
    """Filter phones, events and app events to ``devices``, keeping the full catalogue tables."""
    filtered = {
        name: tables[name].join(devices, "device_id", "left_semi")
        for name in ("phone_brand_device_model", "device_events")
    }
    filtered["app_events"] = tables["app_events"].join(
        filtered["device_events"], "event_id", "left_semi"
    )
    return filtered | {
        name: tables[name] for name in ("app_labels", "label_categories")
    }


def app_uses(
    events: DataFrame, app_events: DataFrame, keep_orphans: bool = False
) -> DataFrame:
    """Join app events that have a non-null ``app_id`` to their events.

    With ``keep_orphans``, unmatched app events are kept with nulls in the event columns.
    """
    valid_df = app_events.filter("app_id IS NOT NULL")
    return valid_df.join(events, "event_id", "left" if keep_orphans else "inner")


def get_device_app_uses(tables: Tables) -> DataFrame:
    """Return the app uses whose event has a non-null ``device_id``."""
    return app_uses(
        tables["device_events"].filter("device_id IS NOT NULL"), tables["app_events"]
    )


def repartition_app_uses(
    uses: DataFrame, n_uses: int, partition_cols: list[str]
) -> DataFrame:
    """Repartition up to ``n_uses`` app uses by key, targeting ``USES_PER_TASK`` rows per task.

    Counting distinct events holds nearly every row in memory, so partitions must scale with rows.
    ``ensure_min_shuffle_partitions`` also scales the upstream join and downstream aggregation.
    """
    spark = uses.sparkSession
    n_partitions = -(-n_uses // USES_PER_TASK)
    # Sorting for the join needs less than half the memory per row of the distinct count.
    ensure_min_shuffle_partitions(spark, n_partitions // 2)
    return uses.repartition(
        max(spark.sparkContext.defaultParallelism, n_partitions), *partition_cols
    )


def device_apps(tables: Tables) -> DataFrame:
    """Return the distinct (``device_id``, ``app_id``) pairs."""
    return get_device_app_uses(tables).select("device_id", "app_id").distinct()


def count_events_by_week_hour(events: DataFrame) -> DataFrame:
    """Count ``events`` per ``device_id`` and ``week_hour``, giving at most 168 rows per device."""
    valid_df = events.dropna(subset=["device_id", "event_time"])
    hour_of_week = week_hour("event_time").alias("week_hour")
    return valid_df.groupBy("device_id", hour_of_week).agg(count("*").alias("events"))


def app_labels(tables: Tables) -> DataFrame:
    """Return the distinct non-null (``app_id``, ``label_id``) pairs."""
    return tables["app_labels"].select("app_id", "label_id").dropna().distinct()


def label_categories(tables: Tables) -> DataFrame:
    """Return the normalized ``category`` of each ``label_id``."""
    normalized = normalize_category("category").alias("category")
    return tables["label_categories"].select("label_id", normalized)


def explode_category_words(categories: DataFrame) -> DataFrame:
    """Explode each ``category`` into one row per ``word``."""
    return categories.withColumn("word", explode(words("category")))


def collect_device_label_sets(tables: Tables) -> DataFrame:
    """Return each device's app count (``apps``) and the distinct ``label_ids`` of those apps.

    Labels are collected once per distinct catalogued app, so the catalogue size bounds each group.
    """
    labels_df = (
        tables["app_labels"].groupBy("app_id").agg(collect_set("label_id").alias("ids"))
    )
    joined_df = lookup_join(device_apps(tables), labels_df, "app_id", "left")
    return joined_df.groupBy("device_id").agg(
        count("*").alias("apps"),
        expr("array_distinct(flatten(collect_list(ids))) AS label_ids"),
    )
