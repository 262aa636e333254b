"""Read input tables as streams and process the available data in micro-batches."""

import re
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr

from featuresweep.sources.stored import StoredTable
from featuresweep.sources.tables import SCHEMAS

# Process a backlog in micro-batches of this size to bound the work repeated after a failure.
BATCH_BYTES = 256 * 1024**3

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Starting a query modifies config and callbacks shared by all threads of a session.
_query_start_lock = threading.Lock()


def read_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream ``<folder>/<name>.parquet``, a file or growing directory, with its declared schema."""
    # The file source only accepts a single file if its path is a glob pattern.
    pattern = re.sub(r"([\\*?\[\]{}])", r"\\\1", str(folder)) + f"/{{{name}}}.parquet"
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", BATCH_BYTES
    )
    return reader.option("maxFileAge", "36500d").parquet(pattern)


def aggregate_with_new_flag(
    stream: DataFrame, key_columns: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate a stream by key, flagging keys first seen in this micro-batch with ``is_new``.

    ``dropDuplicates`` would shuffle every duplicate of a hot key to one task, whereas partial
    aggregation combines them before the shuffle. A key is new if all its rows share one batch time.
    """
    timestamped = stream.withColumn("_batch_time", current_timestamp())
    is_new = expr("min(_batch_time) = max(_batch_time) AS is_new")
    return timestamped.groupBy(*key_columns).agg(is_new, *agg_exprs)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream on all columns, regardless of how late duplicates arrive."""
    return (
        aggregate_with_new_flag(stream, stream.columns).filter("is_new").drop("is_new")
    )


def run_batches(
    stream: DataFrame,
    target: StoredTable,
    process_batch: Callable[[DataFrame, str], None],
) -> DataFrame:
    """Process all available input and return the target table, whose path also holds the checkpoint.

    ``process_batch`` receives each micro-batch's new or changed rows and a load name, and must
    commit that load to ``target`` last. Replays after a failure reuse the name and are idempotent.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if (load_name := f"batch-{batch_id}") not in target.loads():
            process_batch(batch, load_name)
        else:
            consume_batch(batch)

    with _query_start_lock, _use_rocksdb_state_store(stream.sparkSession):
        writer = stream.writeStream.outputMode("update").foreachBatch(on_batch)
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=f"{target.path}/_stream"
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return target.read()


def consume_batch(batch: DataFrame) -> None:
    """Fully consume a micro-batch, which Spark requires to commit its state, even on a replay."""
    batch.write.format("noop").mode("overwrite").save()


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a micro-batch for reuse and unpersist it on exit."""
    try:
        consume_batch(batch.persist())
        yield batch
    finally:
        batch.unpersist()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily use the RocksDB state store, unless the session already configures a provider.

    RocksDB is preferred because state grows with the number of keys seen. A query copies the
    session config when it starts, so the setting can be restored afterwards.
    """
    configured_provider = spark.conf.get(_STATE_STORE, None)
    spark.conf.set(_STATE_STORE, configured_provider or _ROCKSDB)
    try:
        yield
    finally:
        if not configured_provider:
            spark.conf.unset(_STATE_STORE)
