"""Tests for row sharding, array serialization and aggregation of per-shard results."""

from itertools import batched
from unittest.mock import patch

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from featuresweep.learners import sharding
from featuresweep.learners.numeric import (
    shuffle_bytes,
    unshuffle_bytes,
    serialize_arrays,
    deserialize_arrays,
)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 30), max_size=40), st.integers(1, 9))
def test_shards_preserve_rows_and_exceed_size_limit_by_less_than_one_row(
    lengths, batch_size
):
    rows = [list(range(length)) for length in lengths]
    schema = pa.schema({"indices": pa.list_(pa.int64())})
    batches = [
        pa.record_batch([list(chunk)], schema) for chunk in batched(rows, batch_size)
    ]
    with patch.object(sharding, "SHARD_CELLS", 20):
        shards = [
            batch["indices"].to_pylist()
            for batch in sharding.split_into_shards(batches, 2)
        ]
    assert [row for shard in shards for row in shard] == rows
    assert all(
        shard and sum(len(row) + 2 for row in shard[:-1]) < 20 for shard in shards
    )


def test_sums_are_aggregated_by_feature():
    first = sharding.FeatureSums(
        np.array([7, 2, 7]), np.array([[1, 1], [2, 0], [3, 5]])
    )
    second = sharding.FeatureSums(np.array([2]), np.array([[1, 1]]))
    features, sums = sharding.FeatureSums.total(first, second)
    assert (features.tolist(), sums.tolist()) == ([2, 7], [[3, 1], [4, 6]])


def test_array_serialization_round_trip():
    arrays = [np.arange(3, dtype=np.int32), np.zeros(0), np.arange(6.0).reshape(2, 3).T]
    for original, restored in zip(
        arrays, deserialize_arrays(serialize_arrays(*arrays)), strict=True
    ):
        np.testing.assert_array_equal(restored, original, strict=True)


def test_byte_shuffle_round_trip():
    for original in (
        np.array([3, -(2**40)]),
        np.array([0.1 - 2j]),
        np.zeros(0, complex),
    ):
        restored = unshuffle_bytes(shuffle_bytes(original), original.dtype)
        np.testing.assert_array_equal(restored, original, strict=True)


def test_large_input_creates_multiple_shards_per_partition(spark):
    def serialize_ids(batch):
        return serialize_arrays(batch["device_id"].to_numpy())

    df = spark.range(500).toDF("device_id")
    partitions = sharding.build_indexed_shards(df, serialize_ids, 12).glom().collect()
    assert [[key for key, _ in partition] for partition in partitions] == [
        [n] * 3 for n in range(4)
    ]
    ids = [
        deserialize_arrays(payload)[0]
        for partition in partitions
        for _, payload in partition
    ]
    assert sorted(np.concatenate(ids)) == list(range(500))
