"""The raw event feed: text lines of ``event_id,device_id,timestamp``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, get, split, trim

from featuresweep.functions.cells import parse_id, parse_time, text_cell

EVENT_COLUMN_PARSERS = {
    "event_id": parse_id,
    "device_id": parse_id,
    "event_time": parse_time,
}

_STATUS_EXPR = """
CASE WHEN coalesce(trim(line_text), '') = '' THEN 'blank'
     WHEN event_id_cell = 'event_id' THEN 'header'
     WHEN size(cells) != 3 THEN 'field_count'
     WHEN event_id IS NULL OR (device_id IS NULL AND device_id_cell IS NOT NULL) THEN 'bad_id'
     WHEN event_time IS NULL AND event_time_cell IS NOT NULL THEN 'bad_time'
     ELSE 'ok' END"""


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add a parse ``status`` and typed event columns (null unless ``ok``). Supports streaming."""
    # Limit the split: a fourth field is enough to reject a line, however many were concatenated.
    split_df = lines.withColumn(
        "cells", split("line_text", ",", len(EVENT_COLUMN_PARSERS) + 1)
    )
    cells_df = split_df.withColumns(
        {
            f"{c}_cell": text_cell(trim(get("cells", i)))
            for i, c in enumerate(EVENT_COLUMN_PARSERS)
        }
    )
    typed_df = cells_df.withColumns(
        {c: parse(col(f"{c}_cell")) for c, parse in EVENT_COLUMN_PARSERS.items()}
    )
    event_fields_sql = ", ".join(
        f"IF(status = 'ok', {c}, NULL) AS {c}" for c in EVENT_COLUMN_PARSERS
    )
    # The generator blocks predicate pushdown on ``status``, which would parse each line again.
    return typed_df.withColumn("status", expr(_STATUS_EXPR)).selectExpr(
        *lines.columns, f"inline(array(struct(status, {event_fields_sql})))"
    )
