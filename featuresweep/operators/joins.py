"""Join helpers that handle skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftright

# Broadcast threshold for a lookup table of fixed-width rows, based on an actual row count.
MAX_BROADCAST_ROWS = 2_000_000

_MAX_RANGES = 32
_ID_BUCKET_BITS = 12


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table that was just aggregated by the join key.

    Adaptive query execution broadcasts the lookup if it is small and otherwise splits skewed
    partitions, but splitting requires both sides to come directly from a shuffle. An aggregate
    would retain its own partitioning, so the lookup is rebalanced to force a new shuffle.
    """
    return df.join(lookup_df.hint("rebalance"), on, how)


def broadcast_if_small(lookup_df: DataFrame, n_rows: int) -> DataFrame:
    """Broadcast a fixed-width lookup if ``n_rows``, its row count or an upper bound, is small."""
    return lookup_df.hint("broadcast") if n_rows <= MAX_BROADCAST_ROWS else lookup_df


def filter_by_key_ranges(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter a table sorted by an integer key to a few ranges covering the keys in ``keys_df``.

    The ranges exclude the widest gaps between keys. They are pushed down to the Parquet scan, which
    skips row groups outside them, so an outlier key costs one row group instead of a full scan.
    """
    min_key, max_key = keys_df.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return df.limit(0)
    bucket = shiftright(key, max(0, (max_key - min_key).bit_length() - _ID_BUCKET_BITS))
    _, lows, highs = zip(
        *sorted(keys_df.groupBy(bucket).agg(F.min(key), F.max(key)).collect())
    )
    indices_by_gap = sorted(range(1, len(lows)), key=lambda i: highs[i - 1] - lows[i])
    splits = [0, *sorted(indices_by_gap[: _MAX_RANGES - 1]), len(lows)]
    predicates = [
        f"{key} >= {lows[a]}L AND {key} <= {highs[b - 1]}L"
        for a, b in zip(splits, splits[1:])
    ]
    return df.filter(" OR ".join(predicates))
