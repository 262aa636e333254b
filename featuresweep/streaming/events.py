"""Streaming jobs that incrementally update the event log and device features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    collect_set,
    count,
    count_if,
    expr,
    sort_array,
    transform,
)

from featuresweep.functions.calendar import TIME_BUCKETS, hour_start, week_hour
from featuresweep.functions.text import join_with_commas
from featuresweep.operators import links
from featuresweep.operators.joins import lookup_join, filter_by_key_ranges
from featuresweep.session import job
from featuresweep.sources.event_feed import EVENT_COLUMN_PARSERS, parse_lines
from featuresweep.sources.stored import UpsertTable, StoredTable
from featuresweep.sources.tables import TableFolder
from featuresweep.sources.workspace import resolve_output_folder
from featuresweep.streaming.runner import (
    cached,
    deduplicate_stream,
    read_stream,
    run_batches,
    aggregate_with_new_flag,
)


@job
def stream_event_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the raw feed, append deduplicated events, and quarantine invalid lines.

    Events are deduplicated on their parsed values, so a line resent with different formatting is
    a duplicate, while a line with corrected values is a new row.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    events_table = StoredTable(
        spark,
        f"{output_dir}/feed_events",
        "event_id bigint, device_id bigint, event_time timestamp_ntz",
    )
    quarantine_table = StoredTable(
        spark,
        f"{output_dir}/feed_quarantine",
        "line_id bigint, line_text string, status string",
    )

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        with cached(batch_df):
            quarantine_table.append(
                batch_df.filter("reject IS NOT NULL").select("reject.*"), load_id
            )
            events_table.append(
                batch_df.filter("reject IS NULL").drop("reject"), load_id
            )

    parsed_lines = parse_lines(read_stream(spark, input_dir, "event_lines")).selectExpr(
        *EVENT_COLUMN_PARSERS,
        "IF(status = 'ok', NULL, struct(line_id, line_text, status)) AS reject",
    )
    return run_batches(deduplicate_stream(parsed_lines), events_table, write_batch)


@job
def stream_first_phone(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each device's first phone in file order, regardless of arrival order.

    A late-arriving report with an earlier position in its file replaces the stored phone.
    """
    reports = read_stream(spark, input_dir, "phone_brand_device_model")
    first_phones = links.get_first_phones(reports, count("*").alias("reports"))
    return _upsert_by_device(
        first_phones, f"{resolve_output_folder(spark, output_dir)}/device_phones"
    )


@job
def stream_time_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each device's active weekdays, hours and time slots.

    State holds at most 168 hour-of-week values per device. Only devices with new events are
    written. Slots are stored by name, since their encoding depends on all other devices.
    """
    events = read_stream(spark, input_dir, "device_events")
    device_activity = (
        events.dropna(subset=["device_id", "event_time"])
        .groupBy("device_id")
        .agg(
            count("*").alias("events"),
            collect_set(week_hour("event_time")).alias("active"),
        )
    )
    bucket_columns = [
        join_with_commas(
            sort_array(array_distinct(transform("active", bucket_fn)))
        ).alias(f"{name}s")
        for name, bucket_fn in TIME_BUCKETS.items()
    ]
    features = device_activity.select("device_id", "events", *bucket_columns)
    return _upsert_by_device(
        features, f"{resolve_output_folder(spark, output_dir)}/device_times"
    )


@job
def stream_hourly_activity(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count events, distinct devices and events over an hour late, per clock hour.

    Hourly event totals are aggregated under a null device ID, and each device is counted when it
    first appears in that hour. This avoids storing a set of devices in each hour's state.
    """
    hourly_table = UpsertTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/hourly_activity",
        "hour_start timestamp_ntz, events bigint, devices bigint, late_events bigint",
        key=["hour_start"],
        merge={"events": F.max, "devices": F.sum, "late_events": F.max},
    )

    def upsert_batch(batch_df: DataFrame, load_id: str) -> None:
        hourly_updates = batch_df.groupBy("hour_start").agg(
            F.max("events").alias("events"),
            expr("count_if(is_new AND device_id IS NOT NULL) AS devices"),
            F.max("late_events").alias("late_events"),
        )
        hourly_table.upsert(hourly_updates, load_id)

    events = read_stream(spark, input_dir, "device_events").filter(
        "event_time IS NOT NULL"
    )
    keyed_events = events.withColumn("hour_start", hour_start("event_time")).selectExpr(
        "hour_start",
        "explode(IF(device_id IS NULL, array(NULL), array(NULL, device_id))) AS device_id",
        "received_at > event_time + INTERVAL 1 HOUR AS is_late",
    )
    aggregations = [
        count("*").alias("events"),
        count_if("is_late").alias("late_events"),
    ]
    return run_batches(
        aggregate_with_new_flag(
            keyed_events, ["hour_start", "device_id"], *aggregations
        ),
        hourly_table,
        upsert_batch,
    )


@job
def stream_device_labels(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join app events to device events in any arrival order, and upsert each device's labels.

    A stream-stream join without a watermark would keep every app event in state indefinitely.
    Instead, device events and unmatched app events are appended to tables sorted by event ID. Each
    micro-batch reads only the key ranges covering its own IDs. Pending app events that have since
    been matched are removed when their table is compacted.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    known_events_table = StoredTable(
        spark,
        f"{output_dir}/known_events",
        "event_id bigint, device_id bigint, received_at timestamp_ntz",
    )
    pending_apps_table = StoredTable(
        spark, f"{output_dir}/waiting_apps", "event_id bigint, app_id bigint"
    )
    labels_table = UpsertTable(
        spark,
        f"{output_dir}/device_labels",
        "device_id bigint, label_id bigint, first_received timestamp_ntz",
        key=["device_id", "label_id"],
        merge={"first_received": F.min},
    )
    label_lookup = links.app_labels(TableFolder(spark, input_dir))

    def filter_unmatched_apps(pending_apps: DataFrame) -> DataFrame:
        candidate_events = filter_by_key_ranges(
            known_events_table.read(), pending_apps, "event_id"
        )
        return _sort_by_event_id(
            pending_apps.join(candidate_events, "event_id", "left_anti")
        )

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        with cached(batch_df):
            new_events = batch_df.filter("app_id IS NULL").drop("app_id")
            new_apps = batch_df.select("event_id", "app_id").dropna()
            candidate_events = filter_by_key_ranges(
                known_events_table.read(), new_apps, "event_id"
            ).union(new_events)
            candidate_apps = filter_by_key_ranges(
                pending_apps_table.read(), new_events, "event_id"
            ).union(new_apps)
            device_apps = (
                links.app_uses(
                    candidate_events.filter("device_id IS NOT NULL"), candidate_apps
                )
                .groupBy("device_id", "app_id")
                .agg(F.min("received_at").alias("first_received"))
            )
            labels_table.upsert(
                labels_table.combine(lookup_join(device_apps, label_lookup, "app_id")),
                load_id,
            )
            known_events_table.append(
                _sort_by_event_id(new_events), load_id, _sort_by_event_id
            )
            unmatched_apps = new_apps.join(
                candidate_events, "event_id", "left_anti"
            ).distinct()
            pending_apps_table.append(
                _sort_by_event_id(unmatched_apps), load_id, filter_unmatched_apps
            )

    events = read_stream(spark, input_dir, "device_events").drop("event_time")
    app_events = read_stream(spark, input_dir, "app_events").dropna()
    run_batches(
        events.unionByName(app_events, allowMissingColumns=True),
        pending_apps_table,
        process_batch,
    )
    return labels_table.read()


def _sort_by_event_id(rows: DataFrame) -> DataFrame:
    return rows.orderBy("event_id")


def _upsert_by_device(updates: DataFrame, path: str) -> DataFrame:
    """Upsert the updated rows of a streaming aggregate by device ID and return the table's rows."""
    table = UpsertTable(
        updates.sparkSession, path, updates.schema.toDDL(), ["device_id"]
    )
    return run_batches(updates, table, table.upsert)
