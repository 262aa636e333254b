"""Spark ML estimator and model for boosted trees, compatible with ``Pipeline`` and any tuner."""

from dataclasses import asdict, fields

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters, shared
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, raise_error, when

from featuresweep.functions.scores import predicted_class
from featuresweep.functions.vectors import vector_indices, vector_size
from featuresweep.learners.boosting.model import BoostedTrees
from featuresweep.learners.boosting.params import BoostingParams
from featuresweep.learners.dataset import MAX_CLASSES, Dataset
from featuresweep.learners.sharding import stage_rows
from featuresweep.operators.matrix import FeatureLayout


def _make_param(name: str, doc: str, type_converter=TypeConverters.toFloat) -> Param:
    return Param(Params._dummy(), name, doc, type_converter)


class _ColumnParams(
    shared.HasFeaturesCol, shared.HasProbabilityCol, shared.HasPredictionCol
):
    def __init__(self, **values):
        super().__init__()
        self._set(**values)


class BoostedTreesClassifier(
    _ColumnParams,
    Estimator,
    shared.HasLabelCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Classifier for binary feature vectors and zero-based labels; see ``BoostingParams``."""

    idCol = _make_param(
        "idCol", "column of ids by which rows are sampled", TypeConverters.toString
    )
    n_estimators = _make_param(
        "n_estimators", "rounds of one tree per class", TypeConverters.toInt
    )
    max_depth = _make_param(
        "max_depth", "splits from root to leaf", TypeConverters.toInt
    )
    learning_rate = _make_param("learning_rate", "factor on every leaf")
    reg_alpha = _make_param("reg_alpha", "L1 penalty on leaves")
    reg_lambda = _make_param("reg_lambda", "L2 penalty on leaves")
    subsample = _make_param("subsample", "share of rows per tree")
    colsample_bytree = _make_param("colsample_bytree", "share of features per tree")
    colsample_bylevel = _make_param(
        "colsample_bylevel", "share of those features per level"
    )
    objective = _make_param("objective", "loss to minimise", TypeConverters.toString)
    seed = _make_param("seed", "seed of all sampling", TypeConverters.toInt)

    def __init__(self, **values):
        super().__init__(**values)
        self._setDefault(idCol="device_id", **asdict(BoostingParams()))

    def _fit(self, dataset: DataFrame) -> "BoostedTreesModel":
        params = BoostingParams(
            *[self.getOrDefault(f.name) for f in fields(BoostingParams)]
        )
        return self._copyValues(
            BoostedTreesModel(BoostedTrees.fit(self._rows(dataset), params))
        )

    def _rows(self, dataset: DataFrame) -> Dataset:
        label = dataset[self.getLabelCol()]
        features = dataset[self.getFeaturesCol()]
        is_valid_label = label.between(0, MAX_CLASSES - 1) & (label % 1 == 0)
        label_error = raise_error(
            f"Labels must be whole numbers from 0 to {MAX_CLASSES - 1}."
        )
        columns = {
            "device_id": dataset[self.getOrDefault(self.idCol)].cast("bigint"),
            "label": when(is_valid_label, label).otherwise(label_error).cast("int"),
            "fold": lit(0),
            "indices": vector_indices(features),
            "width": vector_size(features),
        }
        rows, n_entries = stage_rows(dataset.withColumns(columns).select(*columns), 0)
        class_stats = rows.groupBy("label").agg(count("*"), F.max("width")).collect()
        if not class_stats:
            raise ValueError("There are no rows to train on.")
        labels, sizes, widths = zip(*class_stats)
        counts = np.bincount(labels, sizes).astype(int)
        layout = FeatureLayout.of({"features": max(widths)})
        n_cells = n_entries + sum(sizes) * len(counts)
        return Dataset(rows, layout, list(range(len(counts))), counts[None], n_cells)


class BoostedTreesModel(
    _ColumnParams, Model, DefaultParamsReadable, DefaultParamsWritable
):
    """Fitted model that adds class probability and prediction columns."""

    def __init__(self, trees: BoostedTrees | None = None):
        super().__init__()
        self.trees = trees

    def write(self) -> DefaultParamsWriter:
        """Return a writer that saves the model's params and trees."""
        return _BoostedTreesModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return a reader that loads saved models."""
        return _BoostedTreesModelReader(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        probs = self.trees.probabilities(vector_indices(dataset[self.getFeaturesCol()]))
        output_columns = {
            self.getProbabilityCol(): array_to_vector(col("_probs")),
            self.getPredictionCol(): predicted_class(probs="_probs").cast("double"),
        }
        return (
            dataset.withColumn("_probs", probs)
            .withColumns(output_columns)
            .drop("_probs")
        )


class _BoostedTreesModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.trees.save(f"{path}/trees")


class _BoostedTreesModelReader(DefaultParamsReader):
    def load(self, path: str) -> BoostedTreesModel:
        model = super().load(path)
        model.trees = BoostedTrees.load(self.sparkSession, f"{path}/trees")
        return model
