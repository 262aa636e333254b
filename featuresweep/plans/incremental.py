"""Jobs that incrementally update stored tables with new events, without reprocessing history."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta
from itertools import groupby
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, to_date

from featuresweep.operators import links
from featuresweep.operators.numbering import number_rows
from featuresweep.session import job
from featuresweep.sources.event_feed import parse_lines
from featuresweep.sources.stored import UpsertTable, StoredTable
from featuresweep.sources.tables import TableFolder, Tables, read_table
from featuresweep.sources.workspace import resolve_output_folder, materialize_with_size


@dataclass(frozen=True)
class IncrementalLoad:
    """A batch of events, described by its arrival date range and event ID range.

    The last day may be incomplete. ``until`` is the high-water mark (latest arrival time) and
    ``last_day_events`` is that day's event count, so a later load can resume with the events
    received ``after`` that time.
    """

    first_day: date
    until: datetime
    last_day_events: int
    lowest_id: int = 0
    highest_id: int = 0
    after: datetime | None = None

    @classmethod
    def named(cls, name: str) -> Self:
        """Parse the first day, high-water mark and last day's event count from a load name."""
        first_day, until, event_count = name.split("_")
        return cls(
            date.fromisoformat(first_day),
            datetime.fromisoformat(until),
            int(event_count),
        )

    @property
    def name(self) -> str:
        """The name under which a table records the load."""
        return f"{self.first_day}_{self.until.isoformat().replace(':', '')}_{self.last_day_events}"

    def app_events(self, tables: Tables) -> DataFrame:
        """Return the app events within the load's event ID range."""
        in_range = col("event_id").between(self.lowest_id, self.highest_id)
        return tables["app_events"].filter(in_range)

    def app_uses(self, tables: Tables) -> DataFrame:
        """Return app usage for the load's date range, with ``day`` and ``is_new`` columns.

        The time and ID range filters are both pushed down to the Parquet scans.
        """
        events = tables["device_events"].filter(
            _received_at_predicate(self.first_day, self.until)
        )
        is_new = f"received_at > TIMESTAMP_NTZ '{self.after}'" if self.after else "true"
        dated_events = events.selectExpr(
            "*", "to_date(received_at) AS day", f"{is_new} AS is_new"
        )
        return links.app_uses(dated_events, self.app_events(tables))


def get_pending_loads(
    table: StoredTable, events: DataFrame, n_loads: int, through_day: str = ""
) -> list[IncrementalLoad]:
    """Split unprocessed events, through the end of ``through_day``, into at most ``n_loads`` loads.

    New events are identified by arrival time rather than load name, so regrouping days never
    applies an event twice. Events must appear in arrival order, and no earlier than their app
    events. Raises ``ValueError`` if a late event appears within the processed part of the last
    loaded day, or before the first loaded day.
    """
    applied_loads = [IncrementalLoad.named(name) for name in table.loads()]
    watermark = applied_loads[-1].until if applied_loads else None
    if applied_loads:
        last_load = applied_loads[-1]
        before_first_load = (
            f"received_at < TIMESTAMP_NTZ '{applied_loads[0].first_day}'"
        )
        event_count = events.filter(
            f"{before_first_load} OR {_received_at_predicate(watermark.date(), watermark)}"
        ).count()
        if event_count > last_load.last_day_events:
            raise ValueError(
                f"{event_count - last_load.last_day_events} events received by {watermark} appeared only after "
                f"that time was loaded into {table.path}. Build it anew, and use through_day to "
                "load only days that are complete."
            )
        events = events.filter(f"received_at >= TIMESTAMP_NTZ '{watermark.date()}'")
    if through_day:
        next_day = date.fromisoformat(through_day) + timedelta(days=1)
        events = events.filter(f"received_at < TIMESTAMP_NTZ '{next_day}'")
    by_day = events.dropna(subset="received_at").groupBy(to_date("received_at"))
    agg_exprs = [F.max("received_at"), count("*"), F.min("event_id"), F.max("event_id")]
    daily_stats = [
        row
        for row in sorted(by_day.agg(*agg_exprs).collect())
        if not watermark or row[1] > watermark
    ]
    loads = []
    for _, group in groupby(
        enumerate(daily_stats), lambda item: item[0] * n_loads // len(daily_stats)
    ):
        dates, max_times, counts, min_ids, max_ids = zip(*(row for _, row in group))
        loads.append(
            IncrementalLoad(
                dates[0],
                max_times[-1],
                counts[-1],
                min(min_ids),
                max(max_ids),
                watermark,
            )
        )
    return loads


@job
def incremental_feature_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    n_loads: int = 3,
    through_day: str = "",
) -> DataFrame:
    """Merge unprocessed events into the stored device-app table and return the table.

    Each event arrives once, so counts are additive across loads. A partially loaded day is
    completed by the next run and counted once. Days after ``through_day`` are skipped.
    """
    tables = TableFolder(spark, input_dir)
    table = UpsertTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/device_apps",
        "device_id bigint, app_id bigint, events bigint, first_day date, last_day date, "
        "days bigint",
        key=["device_id", "app_id"],
        merge={"events": F.sum, "first_day": F.min, "last_day": F.max, "days": F.sum},
    )
    for load in get_pending_loads(table, tables["device_events"], n_loads, through_day):
        app_uses = load.app_uses(tables).filter("device_id IS NOT NULL")
        daily_usage = (
            links.repartition_app_uses(
                app_uses, load.app_events(tables).count(), [*table.key, "day"]
            )
            .groupBy(*table.key, "day")
            .agg(
                expr("count(DISTINCT IF(is_new, event_id, NULL)) AS events"),
                expr("int(bool_and(is_new)) AS days"),
            )
            .filter("events > 0")
            .selectExpr("*", "day AS first_day", "day AS last_day")
        )
        table.upsert(table.combine(daily_usage), load.name)
    return table.read()


@job
def extend_app_vocabulary(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    n_loads: int = 2,
    through_day: str = "",
    split_days: bool = False,
) -> DataFrame:
    """Append new apps from unprocessed events to the vocabulary, preserving existing codes.

    Refitting the vocabulary would shift the codes that a trained model relies on. Instead, codes
    are assigned sequentially by first arrival day, then app ID. The rest of a partially loaded day
    may contain apps that sort before those already encoded. This raises ``ValueError`` unless
    ``split_days`` allows appending them. To avoid it, use ``through_day`` to skip incomplete days.
    """
    tables = TableFolder(spark, input_dir)
    table = StoredTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/app_vocabulary",
        "app_id bigint, code bigint, first_day date",
    )
    sort_key = "struct(first_day, app_id)"
    next_code, max_stored_key = (
        table.read().selectExpr("count(*)", f"max({sort_key})").first()
    )
    for load in get_pending_loads(table, tables["device_events"], n_loads, through_day):
        load_apps = (
            load.app_uses(tables).groupBy("app_id").agg(F.min("day").alias("first_day"))
        )
        new_apps = load_apps.join(table.read(), "app_id", "left_anti")
        ranked = number_rows(
            new_apps.selectExpr("*", "0 AS load"), "load", ["first_day", "app_id"]
        )
        if max_stored_key and ranked.sizes and not split_days:
            if ranked.rows.selectExpr(f"min({sort_key})").first()[0] < max_stored_key:
                raise ValueError(
                    f"{max_stored_key.first_day} was coded before all its apps had arrived. Pass "
                    "split_days to give them the next codes, or through_day to load whole days."
                )
        codes = ranked.rows.selectExpr(
            "app_id", f"position + {next_code} AS code", "first_day"
        )
        table.append(codes, load.name)
        next_code += sum(ranked.sizes.values())
    return table.read()


@job
def merge_event_feed(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed's new and corrected events into a stored copy of the event log.

    The latest valid line is kept for each event. ``origin`` compares it with the originally stored
    event, so the merge is idempotent and the result does not depend on how the feed is batched.
    """
    event_log = UpsertTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/event_log",
        "event_id bigint, device_id bigint, event_time timestamp_ntz, origin string, "
        "line_id bigint, original struct<device_id: bigint, event_time: timestamp_ntz>",
        key=["event_id"],
    )
    events = read_table(spark, input_dir, "device_events").drop("received_at")
    event_log.replace(events.withColumn("origin", lit("kept")), "device_events")
    parsed_lines = parse_lines(read_table(spark, input_dir, "event_lines"))
    changes, n_changes = materialize_with_size(
        get_feed_upserts(event_log.read(), parsed_lines)
    )
    if n_changes:
        event_log.upsert(changes, f"feed-{len(event_log.loads())}")
    return event_log.read().drop("original")


def get_feed_upserts(event_log: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    """Return the event log rows to insert or update from the parsed feed lines."""
    event_struct = "struct(device_id, event_time)"
    latest_lines = (
        parsed_lines.filter("status = 'ok'")
        .groupBy("event_id")
        .agg(
            expr(f"max_by({event_struct}, line_id) AS fed"),
            F.max("line_id").alias("line_id"),
        )
    )
    stored_events = event_log.selectExpr(
        "event_id",
        "line_id AS applied",
        f"IF(line_id IS NULL, {event_struct}, original) AS original",
    )
    return (
        latest_lines.join(stored_events, "event_id", "left")
        .filter("(line_id > applied) IS NOT FALSE")
        .selectExpr(
            "event_id",
            "fed.*",
            """CASE WHEN original IS NULL THEN 'inserted'
                    WHEN original = fed THEN 'kept' ELSE 'updated' END AS origin""",
            "line_id",
            "original",
        )
    )


def _received_at_predicate(first_day: date, until: datetime) -> str:
    return f"received_at >= TIMESTAMP_NTZ '{first_day}' AND received_at <= TIMESTAMP_NTZ '{until}'"
