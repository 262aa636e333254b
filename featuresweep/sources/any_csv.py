"""Read ZIP-compressed CSV files with arbitrary headers, optionally inferring column types.

Files with the same name form one table with the union of their columns. Unreadable files and rows
with the wrong field count are skipped. If a header repeats a name, the first occurrence is used.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    bool_and,
    coalesce,
    col,
    expr,
    get,
    lit,
    transform,
    trim,
    when,
    xxhash64,
)

from featuresweep.functions.cells import (
    parse_boolean,
    parse_id,
    parse_number,
    parse_time,
    text_cell,
)
from featuresweep.functions.csv import split_cells, unquote
from featuresweep.sources import archives
from featuresweep.sources.workspace import materialize

# Each table is a separate DataFrame, so the columns of all tables are collected to the driver.
MAX_COLUMNS = 20_000
# A column gets the first type that parses all its non-null values, falling back to string.
PARSERS = {
    "bigint": parse_id,
    "double": parse_number,
    "boolean": parse_boolean,
    "timestamp_ntz": parse_time,
}


class CsvTable(NamedTuple):
    """A table's ``rows`` and its original column ``headers``.

    Spark column names are case-insensitive, so underscores are appended to a column's name if its
    header is empty or differs from another only in case.
    """

    rows: DataFrame
    headers: list[str]


def read_csv_tables(files: DataFrame, infer_types: bool = False) -> dict[str, CsvTable]:
    """Parse files (``archive_id``, ``file_name``, ``zip_bytes``) into tables keyed by name."""
    table_name_col = expr(
        f"left(file_name, length(file_name) - {len(archives.SUFFIX)})"
    )
    zip_files = files.filter(files.file_name.endswith(archives.SUFFIX))
    chunks = archives.unzip_chunks(zip_files, table_name_col).select(
        "archive_id",
        xxhash64("input_name").alias("table_no"),
        "input_name",
        transform(split_cells(col("header")), unquote).alias("header"),
        transform("records", _cells).alias("records"),
    )
    chunks = materialize(chunks, partition_by="table_no")
    chunks = archives.without_archives(chunks, chunks.filter("header IS NULL"))
    # A file with no valid records yields one row with null cells, which preserves its columns.
    valid_records_expr = "filter(records, cells -> size(cells) = size(header))"
    rows = chunks.filter("header != array('') OR size(records) > 0").selectExpr(
        "table_no",
        "input_name",
        "header",
        f"explode_outer({valid_records_expr}) AS cells",
    )
    tables = {}
    for (table_no, table_name), types in _resolve_column_types(
        rows, infer_types
    ).items():
        table_df = rows.filter(f"table_no = {table_no}L AND cells IS NOT NULL")
        columns = [_cast_column(header, dtype) for header, dtype in types.items()]
        tables[table_name] = CsvTable(
            table_df.select(columns).toDF(*_deduplicate_column_names(types)),
            list(types),
        )
    return tables


def _cells(record: Column) -> Column:
    return transform(split_cells(record), lambda cell: text_cell(unquote(cell)))


def _resolve_column_types(
    df: DataFrame, infer_types: bool
) -> dict[tuple[int, str], dict[str, str]]:
    cells = (
        df.selectExpr("*", "posexplode(header) AS (place, name)")
        .filter("array_position(header, name) = place + 1")
        .select(
            "table_no",
            "input_name",
            "name",
            _trim_cell(get("cells", "place")).alias("cell"),
        )
    )
    type_candidates = [
        when(
            bool_and(when(cells.cell.isNotNull(), parse(cells.cell).isNotNull())), dtype
        )
        for dtype, parse in (PARSERS if infer_types else {}).items()
    ]
    columns = cells.groupBy("table_no", "input_name", "name").agg(
        coalesce(*type_candidates, lit("string"))
    )
    if len(column_rows := columns.take(MAX_COLUMNS + 1)) > MAX_COLUMNS:
        raise ValueError(f"The files have more than {MAX_COLUMNS} different columns.")
    types_by_table = {}
    for table_no, table_name, column_name, dtype in sorted(column_rows):
        types_by_table.setdefault((table_no, table_name), {})[column_name] = dtype
    return types_by_table


def _cast_column(header: str, dtype: str) -> Column:
    cell = get("cells", (array_position("header", header) - 1).cast("int"))
    return PARSERS[dtype](_trim_cell(cell)) if dtype in PARSERS else cell


def _trim_cell(cell: Column) -> Column:
    return text_cell(trim(cell))


def _deduplicate_column_names(headers: Iterable[str]) -> list[str]:
    names = {}
    for name in headers:
        while not name or name.lower() in names:
            name += "_"
        names[name.lower()] = name
    return list(names.values())
