"""Spark ML ``Pipeline`` stages for binary (0/1) features and a numeric label."""

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasOutputCol
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, explode, expr, stddev_pop

from featuresweep.functions.vectors import vector_indices, vector_size


class CorrelationSelector(Estimator, HasFeaturesCol, HasLabelCol, HasOutputCol):
    """Selects the top ``n_features`` features by squared correlation with the label.

    An undefined correlation counts as 0, and ties go to the lower index. MLlib's own selector ranks
    by p-values, which all round to 0 on large datasets.
    """

    n_features = Param(
        Params._dummy(), "n_features", "columns to keep", TypeConverters.toInt
    )

    def __init__(self, **values):
        super().__init__()
        self._setDefault(n_features=100, outputCol="selected")._set(**values)

    def _fit(self, dataset: DataFrame) -> VectorSlicer:
        features = dataset[self.getFeaturesCol()]
        k = self.getOrDefault(self.n_features)
        label = dataset[self.getLabelCol()].cast("double")
        stats = dataset.agg(count("*"), F.sum(label), F.max(vector_size(features)))
        n, label_sum, n_columns = stats.first()
        active = dataset.select(
            explode(vector_indices(features)).alias("index"), label.alias("y")
        )
        # The score is the squared correlation, up to a factor shared by all features.
        covariance = f"{n}D * sum(y) - count(*) * {label_sum!r}D"
        score = f"try_divide(pow({covariance}, 2), count(*) * ({n}D - count(*)))"
        scored = (
            active.groupBy("index")
            .agg(expr(score).alias("strength"))
            .filter("strength > 0")
        )
        selected = {
            row["index"] for row in scored.orderBy(desc("strength"), "index").take(k)
        }
        fallback = [
            index for index in range(min(n_columns, k)) if index not in selected
        ]
        indices = sorted([*selected, *fallback][:k])
        return VectorSlicer(
            inputCol=self.getFeaturesCol(),
            outputCol=self.getOutputCol(),
            indices=indices,
        )


class Ridge(Estimator, HasFeaturesCol, HasLabelCol):
    """Minimises the mean squared error plus ``penalty`` times the sum of squared weights.

    MLlib divides its penalty by the standard deviation of the labels; this estimator cancels that
    scaling.
    """

    penalty = Param(
        Params._dummy(), "penalty", "factor on squared weights", TypeConverters.toFloat
    )

    def __init__(self, **values):
        super().__init__()
        self._setDefault(penalty=0.1)._set(**values)

    def _fit(self, dataset: DataFrame) -> LinearRegressionModel:
        (label_stddev,) = dataset.agg(stddev_pop(self.getLabelCol())).first()
        return LinearRegression(
            featuresCol=self.getFeaturesCol(),
            labelCol=self.getLabelCol(),
            regParam=self.getOrDefault(self.penalty) * label_stddev,
            standardization=False,
        ).fit(dataset)
