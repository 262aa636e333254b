"""Pairwise comparison of rows within a bucket, using tiles of bounded size.

Each bucket is hash-partitioned into *stripes*, and each pair of stripes forms a *tile*. Every pair
of rows belongs to exactly one tile, so skewed buckets are distributed across the cluster.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if

from featuresweep.operators.joins import lookup_join

_PAIRS_PER_BATCH = 1 << 13


def replicate_to_tiles(df: DataFrame, rows_per_stripe: int) -> DataFrame:
    """Replicate rows with ``bucket``, ``node`` and ``settled`` to each ``tile`` that compares them.

    No tiles are created for pairs of settled rows, which need no comparison. Rows with nothing to
    compare against are dropped. ``side`` is 1 or 2 in a tile of two different stripes, and 0 when
    a stripe is paired with itself.
    """
    bucket_sizes = df.groupBy("bucket").agg(
        count_if(~df.settled).alias("n_open"), count_if("settled").alias("n_settled")
    )
    stripe_counts = bucket_sizes.filter(
        "n_open > 0 AND n_open + n_settled > 1"
    ).selectExpr(
        "bucket",
        f"ceil(n_open / {rows_per_stripe}) AS open_stripes",
        f"ceil(n_settled / {rows_per_stripe}) AS settled_stripes",
    )
    # Settled stripes have negative ids.
    stripe_expr = "if(settled, ~pmod(xxhash64(node), settled_stripes), pmod(xxhash64(node), open_stripes))"
    paired_stripes_expr = (
        "explode(sequence(if(settled, 0, -settled_stripes), open_stripes - 1))"
    )
    return (
        lookup_join(df, stripe_counts, "bucket")
        .selectExpr("*", f"{stripe_expr} AS own", f"{paired_stripes_expr} AS other")
        .selectExpr(
            *df.columns,
            "xxhash64(bucket, least(own, other), greatest(own, other)) AS tile",
            "tinyint(if(own = other, 0, if(own < other, 1, 2))) AS side",
        )
    )


def apply_per_tile(df: DataFrame, compare_fn: Callable, schema: str) -> DataFrame:
    """Apply ``compare_fn`` to the rows of each tile, sorted by ``node``."""

    def sort_and_compare(tile: pa.Table) -> pa.Table:
        return compare_fn(tile.sort_by("node").combine_chunks())

    return df.groupBy("tile").applyInArrow(sort_and_compare, schema)


def get_tile_pair_mask(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's left and right row indices and a boolean mask of the pairs to compare."""
    side = tile["side"].to_numpy()
    left = np.flatnonzero(side != 2)
    right = np.flatnonzero(side != 1)
    return left, right, (left[:, None] < right) | side.any()


def apply_per_tile_batch(df: DataFrame, compare_fn: Callable, schema: str) -> DataFrame:
    """Like ``apply_per_tile``, but passes many complete tiles per call. Suits mostly tiny tiles."""

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            tile_ids = batch["tile"].to_numpy()
            if last_tile_start := tile_ids.searchsorted(tile_ids[-1]):
                yield compare_fn(batch[:last_tile_start])
            pending = [batch[last_tile_start:]]
        yield from map(compare_fn, pending)

    sorted_df = df.repartition("tile").sortWithinPartitions("tile", "side", "node")
    return sorted_df.mapInArrow(compare_partition, schema)


def iter_tile_pairs(tiles: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index pairs to compare in a batch of tiles, in chunks of bounded size."""
    tile_ids = tiles["tile"].to_numpy()
    side = tiles["side"].to_numpy()
    row_indices = np.arange(len(tile_ids))
    tile_ends = tile_ids.searchsorted(tile_ids, "right")
    right_starts = (3 * tile_ends + side).searchsorted(3 * tile_ends + 2)
    counts = tile_ends - np.choose(side, [row_indices + 1, right_starts, tile_ends])
    splits = counts.cumsum().searchsorted(
        range(_PAIRS_PER_BATCH, counts.sum(), _PAIRS_PER_BATCH)
    )
    for chunk in np.split(row_indices, splits):
        left = chunk.repeat(counts[chunk])
        right_offsets = (tile_ends[chunk] - counts[chunk].cumsum()).repeat(
            counts[chunk]
        )
        yield left, right_offsets + np.arange(len(left))
