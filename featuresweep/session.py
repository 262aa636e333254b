"""Spark session setup and concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import wraps
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Optimize skewed joins even if that introduces an extra shuffle.
FORCE_SKEW_JOIN_CONF = "spark.sql.adaptive.forceOptimizeSkewedJoin"
# Number of shuffle partitions before adaptive query execution (AQE) coalesces the small ones.
INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    FORCE_SKEW_JOIN_CONF: "true",
    # Prefer a shuffled hash join to a sort-merge join when all partitions of one side fit this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Smaller Arrow batches let Python processing overlap with data transfer.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Over TCP, every Python task waits 40 ms for an ACK, which adds up during training.
    "spark.python.unix.domain.socket.enabled": "true",
    # Shuffle files are only cleaned up once their plan is garbage collected.
    "spark.cleaner.periodicGC.interval": "5min",
    # Checkpoint only the state that each micro-batch changed.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A job generates a few hundred classes; caching them avoids recompiling them for each step.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording a Python call site for every Column operation triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(
    app_name: str = "featuresweep", conf: Mapping | None = None
) -> SparkSession:
    """Get or create a session. The master and resources come from ``spark-submit`` or ``conf``."""
    options = {**SPARK_CONF, **(conf or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def job(function: Callable[..., T]) -> Callable[..., T]:
    """Decorate a job entry point to force skew join optimization unless already configured."""

    @wraps(function)
    def wrapper(spark: SparkSession, *args, **kwargs) -> T:
        if spark.conf.get(FORCE_SKEW_JOIN_CONF, None) is None:
            spark.conf.set(FORCE_SKEW_JOIN_CONF, "true")
        return function(spark, *args, **kwargs)

    return wrapper


def ensure_min_shuffle_partitions(spark: SparkSession, min_partitions: int) -> None:
    """Raise the session's initial shuffle partition count to at least ``min_partitions``.

    Unlike ``repartition``, this still lets AQE split skewed join partitions and coalesce
    partitions for smaller tables. The count is never lowered.
    """
    current = spark.conf.get(
        INITIAL_PARTITIONS_CONF, spark.conf.get("spark.sql.shuffle.partitions")
    )
    if min_partitions > int(current):
        spark.conf.set(INITIAL_PARTITIONS_CONF, min_partitions)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run callables that launch Spark jobs in a thread pool, to use otherwise idle cores."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
