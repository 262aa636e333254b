"""Assign consecutive, ordered row numbers without moving a whole group to a single partition."""

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, expr, lit

from featuresweep.sources.workspace import materialize

# Maximum number of offsets collected to the driver. Each group and each sorted partition needs
# one, so the grouping column should have low cardinality, such as a class or cohort.
MAX_OFFSETS = 500_000


@dataclass(frozen=True)
class NumberedRows:
    """Rows with ``position``, ``group_no`` and ``group_size``, plus group sizes in group order."""

    rows: DataFrame
    sizes: dict


def number_rows(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str]
) -> NumberedRows:
    """Number rows from 0 within a few arbitrarily large groups. ``group_col`` must not be null.

    A window function would sort each group in a single task. Instead, a range-partitioned sort
    distributes the groups and each task numbers its rows locally. Only offsets and counts per
    partition and group are collected, to convert local numbers into positions. The sorted rows are
    materialized because range boundaries are sampled and would change if the sort were recomputed.
    """
    sorted_df = materialize(
        df.orderBy(group_col, *order_by).selectExpr(
            "*",
            "spark_partition_id() AS _task",
            "monotonically_increasing_id() AS _serial",
        )
    )
    partition_stats = (
        sorted_df.groupBy("_task", group_col)
        .agg(expr("min(_serial) AS _first"), expr("count(*)"))
        .orderBy("_first")
        .take(MAX_OFFSETS + 1)
    )
    if len(partition_stats) > MAX_OFFSETS:
        raise ValueError(
            f"{group_col} has too many distinct values to number rows within them."
        )

    sizes, offsets, rows_before = Counter(), {}, 0
    for partition_id, group, first_id, n_rows in partition_stats:
        offsets[partition_id] = rows_before - first_id
        sizes[group] += n_rows
        rows_before += n_rows
    partition_offsets = _array_literal_sql(
        offsets.get(i, 0) for i in range(max(offsets, default=0) + 1)
    )
    group_starts = _array_literal_sql(accumulate(sizes.values(), initial=0))
    groups = lit(list(sizes)).cast(f"array<{dict(df.dtypes)[group_col]}>")
    group_no = (array_position(groups, col(group_col)) - 1).cast("int")
    numbered_df = sorted_df.withColumn("group_no", group_no).selectExpr(
        "* EXCEPT (_task, _serial)",
        f"_serial + {partition_offsets}[_task] - {group_starts}[group_no] AS position",
        f"{_array_literal_sql(sizes.values() or [0])}[group_no] AS group_size",
    )
    return NumberedRows(numbered_df, dict(sizes))


def _array_literal_sql(numbers: Iterable[int]) -> str:
    """Build SQL that constant-folds to an array literal and parses quickly at any length."""
    return f"CAST(split('{','.join(map(str, numbers))}', ',') AS array<bigint>)"
