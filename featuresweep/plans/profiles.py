"""Jobs that profile devices and target groups by the attributes used to build features."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    row_number,
    to_date,
)

from featuresweep.functions.calendar import time_bucket_names, hour_of, weekday_of
from featuresweep.functions.text import words
from featuresweep.operators import links
from featuresweep.operators.cohorts import cohort_devices
from featuresweep.operators.joins import lookup_join
from featuresweep.session import job
from featuresweep.sources.tables import TableFolder, read_table
from featuresweep.sources.workspace import materialize


@job
def device_app_pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the event count and first and last seen times for each device-app pair.

    The app feature block only records presence; this adds frequency and timing. An app listed
    twice in the same event is counted once.
    """
    tables = TableFolder(spark, input_dir)
    n_uses = tables["app_events"].count()
    app_uses = links.repartition_app_uses(
        links.get_device_app_uses(tables), n_uses, ["event_id", "app_id"]
    )
    return app_uses.groupBy("device_id", "app_id").agg(
        count_distinct("event_id").alias("events"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )


@job
def device_label_categories(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the app count and cleaned category for each device-label pair.

    This shows the lineage of a device's label and category features. ``category`` is null for
    labels missing from the category table.
    """
    tables = TableFolder(spark, input_dir)
    labelled_apps = lookup_join(
        links.device_apps(tables), links.app_labels(tables), "app_id"
    )
    label_counts = labelled_apps.groupBy("device_id", "label_id").agg(
        count("*").alias("apps")
    )
    with_categories = label_counts.join(
        links.label_categories(tables), "label_id", "left"
    )
    return with_categories.select("device_id", "label_id", "apps", "category")


@job
def device_word_sets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the sorted, distinct words in each device's app categories.

    This is a human-readable form of the word feature block. Devices with no words are omitted.
    """
    tables = TableFolder(spark, input_dir)
    label_words = links.label_categories(tables).select(
        "label_id", words("category").alias("own")
    )
    return (
        links.collect_device_label_sets(tables)
        .selectExpr("device_id", "explode(label_ids) AS label_id")
        .join(label_words.filter("size(own) > 0"), "label_id")
        .groupBy("device_id")
        .agg(expr("sort_array(array_distinct(flatten(collect_list(own)))) AS words"))
        .selectExpr(
            "device_id", "array_join(words, ' ') AS words", "size(words) AS word_count"
        )
    )


@job
def device_time_shares(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the share of each device's events per weekday, hour and weekday-hour slot.

    These are the frequencies underlying the binary time features. A device's shares sum to 1 within
    each block. Events with a null device ID or timestamp are excluded.
    """
    hourly_counts = _week_hour_totals(read_table(spark, input_dir, "device_events"))
    return (
        hourly_counts.select(
            "*",
            explode(time_bucket_names(hourly_counts.week_hour)).alias(
                "block", "bucket"
            ),
        )
        .groupBy("device_id", "block", "bucket")
        .agg(F.sum("events").alias("events"), F.max("total").alias("total"))
        .selectExpr("*", "events / total AS share")
    )


@job
def device_activity_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each cohort device's phone and its counts of events, active days, apps and labels.

    Use this to find devices with little data for modelling. Missing counts default to 0.
    """
    tables = TableFolder(spark, input_dir)
    events = tables["device_events"].filter("device_id IS NOT NULL")
    activity = events.groupBy("device_id").agg(
        count("*").alias("events"),
        count_distinct(to_date("event_time")).alias("active_days"),
    )
    app_label_counts = links.collect_device_label_sets(tables).selectExpr(
        "device_id", "apps", "bigint(size(label_ids)) AS labels"
    )
    phones = links.get_first_phones(tables["phone_brand_device_model"]).drop("file_pos")
    return (
        cohort_devices(tables)
        .join(phones, "device_id", "left")
        .join(activity, "device_id", "left")
        .join(app_label_counts, "device_id", "left")
        .selectExpr("split", "* EXCEPT (split)")
        .fillna(0)
    )


@job
def group_time_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each target group's activity by weekday and hour, weighting devices equally.

    ``mean_share`` averages the per-device weekly distributions, so that a single high-volume
    device cannot dominate its group.
    """
    tables = TableFolder(spark, input_dir)
    hourly_counts = _week_hour_totals(tables["device_events"]).join(
        _get_labelled_devices(tables), "device_id"
    )
    hourly_stats = hourly_counts.groupBy("demo_group", "week_hour").agg(
        F.sum("events").alias("events"),
        count("*").alias("devices"),
        expr("sum(events / total) AS shares"),
        expr("count_if(week_hour = first_week_hour) AS first_seen"),
    )
    # first_seen counts each device in exactly one of its group's hourly buckets (at most 168).
    group_size = F.sum("first_seen").over(Window.partitionBy("demo_group"))
    return hourly_stats.select(
        "demo_group",
        weekday_of(col("week_hour")).alias("weekday"),
        hour_of(col("week_hour")).alias("hour"),
        "events",
        "devices",
        (col("shares") / group_size).alias("mean_share"),
    )


@job
def group_top_apps(spark: SparkSession, input_dir: str, top: int = 20) -> DataFrame:
    """Return each group's top apps, ranked by in-group device share minus overall device share.

    Use this before training to check that apps are predictive of the target. Only training devices
    with a group and at least one app are included. Ties are broken by lowest app ID.
    """
    tables = TableFolder(spark, input_dir)
    device_apps = materialize(
        links.device_apps(tables).join(_get_labelled_devices(tables), "device_id")
    )
    group_sizes = device_apps.groupBy("demo_group").agg(
        count_distinct("device_id").alias("in_group")
    )
    device_counts = (
        device_apps.groupBy("demo_group", "app_id")
        .agg(count("*").alias("devices"))
        .withColumn("with_app", F.sum("devices").over(Window.partitionBy("app_id")))
        .withColumn("everyone", group_sizes.agg(F.sum("in_group")).scalar())
    )
    # Cross-multiply the shares for an exact ranking, using decimals to avoid overflow.
    scaled_share_diff = expr(
        "CAST(devices AS DECIMAL(18)) * CAST(everyone AS DECIMAL(18))"
        " - CAST(with_app AS DECIMAL(18)) * CAST(in_group AS DECIMAL(18))"
    )
    # The rank filter is pushed down, so each task shuffles only its local top apps per group.
    rank_window = Window.partitionBy("demo_group").orderBy(
        scaled_share_diff.desc(), "app_id"
    )
    return (
        lookup_join(device_counts, group_sizes, "demo_group")
        .withColumn("app_rank", row_number().over(rank_window))
        .filter(col("app_rank") <= top)
        .selectExpr(
            "demo_group",
            "app_rank",
            "app_id",
            "devices",
            "devices / in_group AS group_share",
            "with_app / everyone AS overall_share",
        )
    )


def _get_labelled_devices(tables: TableFolder) -> DataFrame:
    return tables["gender_age_train"].select("device_id", "demo_group").dropna()


def _week_hour_totals(events: DataFrame) -> DataFrame:
    """Count events per device and hour of the week; each window partition has at most 168 rows."""
    device_window = Window.partitionBy("device_id")
    return links.count_events_by_week_hour(events).withColumns(
        {
            "total": F.sum("events").over(device_window),
            "first_week_hour": F.min("week_hour").over(device_window),
        }
    )
