"""Compute global running totals without moving all rows to a single partition."""

from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, spark_partition_id
from pyspark.sql.types import LongType, StructField, StructType

from featuresweep.sources.tables import create_literal_dataframe
from featuresweep.sources.workspace import materialize


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[str], value_column: str
) -> DataFrame:
    """Add ``total_before``, the sum of a non-null integer column over all preceding rows.

    Rows are range-partitioned, sorted and summed within each partition. Only one total per
    partition is collected and broadcast. The sorted rows are materialized because the range
    boundaries are sampled and would change if the sort were recomputed.
    """

    def add_partition_prefix_sum(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            values = batch[value_column].to_numpy().astype("int64")
            yield batch.append_column(
                "total_before", pa.array(total + values.cumsum() - values)
            )
            total += values.sum()

    schema = StructType([*df.schema, StructField("total_before", LongType())])
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    local_sums = materialize(
        sorted_df.mapInArrow(add_partition_prefix_sum, schema).withColumn(
            "task", spark_partition_id()
        )
    )
    partition_totals = dict(
        sorted(local_sums.groupBy("task").sum(value_column).collect())
    )
    offsets = list(
        zip(partition_totals, accumulate(partition_totals.values(), initial=0))
    )
    offsets_df = create_literal_dataframe(
        df.sparkSession, offsets, "task int, task_start bigint"
    )
    return (
        local_sums.join(broadcast(offsets_df), "task")
        .withColumn("total_before", col("total_before") + col("task_start"))
        .drop("task", "task_start")
    )
