"""Utilities for partitioning feature rows across learner tasks.

Sizes are measured in *cells*: a row's entries, plus one per class. A task processes its rows in
*shards* of bounded size and sums their results, so that per-task memory and the number of tasks
in a shuffle can be tuned independently.
"""

import gc
import math
import socket
from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from featuresweep.sources.workspace import materialize_with_size

# Indexing a shard takes about 60 bytes per cell.
SHARD_CELLS = 2_000_000
SHARDS_PER_TASK = 64
# Below this many cells, task startup overhead exceeds the processing time.
MIN_SHARD_CELLS = 125_000

Batches = Iterator[pa.RecordBatch]


class FeatureSums(NamedTuple):
    """A shard's partial aggregate for one pass: a row of ``sums`` per entry in ``features``."""

    features: np.ndarray
    sums: np.ndarray

    @classmethod
    def total(cls, *partials: "FeatureSums") -> Self:
        """Sum partial aggregates by feature."""
        features, sums = map(np.concatenate, zip(*partials))
        order = features.argsort(kind="stable")
        starts = np.flatnonzero(np.diff(features[order], prepend=-1))
        return cls(features[order[starts]], np.add.reduceat(sums[order], starts))

    def absorb(self, other: "FeatureSums") -> "FeatureSums":
        """Merge two ``total`` results with one copy and no sort. Mutates and invalidates self."""
        idx = self.features.searchsorted(other.features)
        is_new = idx == self.features.searchsorted(other.features, "right")
        self.sums[idx[~is_new]] += other.sums[~is_new]
        merged = (
            np.insert(old, idx[is_new], new[is_new], 0) for old, new in zip(self, other)
        )
        return FeatureSums(*merged)


class BroadcastObject:
    """Broadcasts an object for reuse across passes, sending its code and data once per worker."""

    def __init__(self, spark: SparkSession, target: object):
        self._shared = spark.sparkContext.broadcast(
            {"pickled": cloudpickle.dumps(target)}
        )

    def step(self, method: Callable, *arguments) -> Callable:
        """Return a task function that calls the object's method with leading arguments bound."""
        return partial(_call, self._shared, method.__name__, *arguments)


def _call(shared: Broadcast, method: str, *arguments):
    cache = shared.value
    if "target" not in cache:
        cache["target"] = cloudpickle.loads(cache["pickled"])
        # Workers run garbage collection after every task, which takes longer than a short task
        # unless the objects from imported libraries are frozen.
        gc.unfreeze()
        gc.collect()
        cache["connections"] = [
            obj for obj in gc.get_objects() if type(obj) is socket.socket
        ]
        gc.freeze()
    _enable_tcp_quickack(cache["connections"])
    return getattr(cache["target"], method)(*arguments)


def _enable_tcp_quickack(connections: list[socket.socket]) -> None:
    """Avoid the per-task 40 ms TCP delayed-ACK stall between the worker and executor.

    Linux reverts to delayed ACKs between tasks. Unix sockets have no such delay and reject these
    options.
    """
    for connection in connections:
        with suppress(OSError):
            connection.setsockopt(socket.IPPROTO_TCP, socket.TCP_NODELAY, 1)
            if hasattr(socket, "TCP_QUICKACK"):
                connection.setsockopt(socket.IPPROTO_TCP, socket.TCP_QUICKACK, 1)


def stage_rows(df: DataFrame, n_classes: int) -> tuple[DataFrame, int]:
    """Materialize feature rows and count their cells."""
    return materialize_with_size(df, f"size(indices) + {n_classes}")


def compute_shard_count(spark: SparkSession, cells: int, copies: int = 1) -> int:
    """Choose a shard count that bounds shard size and balances cores at ``copies`` tasks each."""
    cores = spark.sparkContext.defaultParallelism // copies
    parallelism = max(2, min(cores, math.ceil(cells / MIN_SHARD_CELLS)))
    return parallelism * max(1, math.ceil(cells / (parallelism * SHARD_CELLS)))


def compute_task_count(spark: SparkSession, cells: int) -> int:
    """Choose a task count that bounds retry cost and uses as many cores as the data justifies."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(cells / MIN_SHARD_CELLS)
    )
    return max(2, parallelism, math.ceil(cells / (SHARD_CELLS * SHARDS_PER_TASK)))


def build_indexed_shards(
    df: DataFrame,
    index_fn: Callable[[pa.RecordBatch], bytes],
    n_shards: int,
    copies: int = 1,
) -> RDD:
    """Hash rows into shards, index each once, and replicate to ``copies`` consecutive partitions.

    Partition n holds at most ``SHARDS_PER_TASK`` (n, shard) pairs. The RDD has a partitioner, so a
    union with a co-partitioned RDD (partitioned by ``int``, with the same partition count) combines
    the two partition by partition, without a shuffle or an extra Python worker.
    """
    cores = max(2, df.sparkSession.sparkContext.defaultParallelism // copies)
    n_partitions = min(
        n_shards, cores * math.ceil(n_shards / (cores * SHARDS_PER_TASK))
    )

    def index_shard(key: tuple, shard: pa.Table) -> pa.Table:
        (batch,) = shard.sort_by("device_id").combine_chunks().to_batches()
        return pa.table(
            {"hand": [key[0].as_py() % n_partitions], "payload": [index_fn(batch)]}
        )

    sharded_df = df.selectExpr(
        "*", f"int(pmod(xxhash64(device_id), {n_shards})) AS shard"
    )
    grouped = sharded_df.repartitionById(n_shards, "shard").groupBy("shard")
    replicated_df = grouped.applyInArrow(
        index_shard, "hand long, payload binary"
    ).selectExpr(
        f"explode(sequence(hand * {copies}, (hand + 1) * {copies} - 1))", "payload"
    )
    return replicated_df.rdd.partitionBy(n_partitions * copies, int)


def partition_by_modulo(
    keys: np.ndarray, n_partitions: int
) -> list[np.ndarray | slice]:
    """Return the indices of the keys in each partition, assigned by key modulo ``n_partitions``."""
    if n_partitions == 1:
        return [slice(None)]
    partition_ids = (keys % n_partitions).astype(np.min_scalar_type(n_partitions))
    ends = np.bincount(partition_ids, minlength=n_partitions).cumsum()
    return np.split(partition_ids.argsort(kind="stable"), ends[:-1])


def split_into_shards(batches: Batches, n_classes: int) -> Batches:
    """Regroup a task's rows into one batch per shard. Requires an ``indices`` column."""
    pending, cell_offset = [], 0
    for batch in batches:
        ends = (
            cell_offset
            + (batch["indices"].value_lengths().to_numpy() + n_classes).cumsum()
        )
        stops = (
            np.flatnonzero(
                np.diff(ends // SHARD_CELLS, prepend=cell_offset // SHARD_CELLS)
            )
            + 1
        )
        start = 0
        for stop in stops.tolist():
            yield pa.concat_batches([*pending, batch[start:stop]])
            pending, start = [], stop
        if start < len(batch):
            pending.append(batch[start:])
        cell_offset = ends.max(initial=cell_offset)
    if pending:
        yield pa.concat_batches(pending)
