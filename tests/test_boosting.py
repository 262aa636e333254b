"""Tests for boosted tree subsampling, training and input validation."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.linalg import Vectors
from featuresweep.learners.boosting.estimator import BoostedTreesClassifier
from featuresweep.learners.boosting.params import BoostingParams
from tests.datasets import to_dense, random_dataset

SUBSAMPLING_PARAMS = BoostingParams(
    4, 3, subsample=0.7, colsample_bytree=0.8, colsample_bylevel=0.5, seed=5
)


@pytest.fixture(scope="module")
def data(spark):
    return random_dataset(spark)


def test_subsampling_matches_configured_rates_and_varies_by_round():
    ids, features = np.arange(20_000), np.arange(1000)
    first_mask, second_mask = (
        SUBSAMPLING_PARAMS.drawn_rows(ids, round_no) for round_no in (1, 2)
    )
    assert first_mask.mean() == pytest.approx(0.7, abs=0.01)
    assert (first_mask & second_mask).mean() == pytest.approx(0.49, abs=0.01)

    samples = [
        SUBSAMPLING_PARAMS.drawn_features(features, 1000, round_no, 0)
        for round_no in range(500)
    ]
    assert {len(sample) for sample in samples} == {400}
    assert np.bincount(np.concatenate(samples)) / 500 == pytest.approx(0.4, abs=0.1)
    assert (
        len(
            replace(SUBSAMPLING_PARAMS, colsample_bylevel=1e-6).drawn_features(
                features, 1000, 1, 0
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    "bad", [{"max_depth": 0}, {"subsample": 1.5}, {"reg_alpha": -1}]
)
def test_rejects_invalid_parameters(bad):
    with pytest.raises(ValueError, match="Invalid"):
        BoostingParams(**bad)


def test_stump_matches_hand_computed_values(spark):
    rows = [(i, i // 4, Vectors.dense([i < 4])) for i in range(12)]
    df = spark.createDataFrame(rows, ["device_id", "label", "features"])
    model = BoostedTreesClassifier(n_estimators=1, max_depth=1).fit(df)
    root, absent_leaf, present_leaf = sorted(
        model.trees.nodes.filter("label = 0").collect()
    )
    actual = (root.gain, present_leaf.leaf_value, absent_leaf.leaf_value)
    assert actual == pytest.approx((1.609756, 0.06, -0.036585), abs=1e-6)


@pytest.mark.parametrize(
    "label, value, message",
    [(0.0, 0.5, "must be 0 or 1"), (0.5, 1.0, "must be whole numbers")],
)
def test_rejects_non_binary_features_and_non_integer_labels(
    spark, label, value, message
):
    df = spark.createDataFrame(
        [(1, label, Vectors.dense([value]))], ["id", "label", "features"]
    )
    with pytest.raises(Exception, match=message):
        BoostedTreesClassifier(idCol="id").fit(df)
