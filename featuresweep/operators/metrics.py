"""Evaluation metrics for grouped predictions.

A metric takes predictions and grouping columns, and returns those columns with a ``score``
(higher is better). Classification predictions have ``true_class`` and ``probs``; regression
predictions have ``target`` and ``prediction``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, get, lit, split, sqrt, when

from featuresweep.functions import scores

Metric = Callable[[DataFrame, Sequence[str]], DataFrame]


def mean_metric_columns() -> dict[str, Column]:
    """Return the classification metrics that can be computed together in a single aggregation."""
    is_correct = scores.predicted_class() == col("true_class")
    return {
        "neg_log_loss": avg(scores.true_class_log_prob()),
        "accuracy": avg(is_correct.cast("int")),
        "neg_rmse": -sqrt(avg(scores.squared_error())),
    }


def neg_log_loss(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the mean log of the true class's clipped probability."""
    return predictions.groupBy(*by).agg(
        mean_metric_columns()["neg_log_loss"].alias("score")
    )


def accuracy(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the fraction of rows whose most probable class is the true class."""
    return predictions.groupBy(*by).agg(
        mean_metric_columns()["accuracy"].alias("score")
    )


def neg_rmse(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the negative RMSE of class probabilities or regression predictions."""
    if "probs" in predictions.columns:
        score = mean_metric_columns()["neg_rmse"]
    else:
        score = expr("-sqrt(avg(pow(prediction - target, 2)))")
    return predictions.groupBy(*by).agg(score.alias("score"))


def auc(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the macro-averaged ROC AUC over the classes for which it is defined."""
    return class_auc(predictions, by).groupBy(*by).agg(avg("auc").alias("score"))


METRICS: dict[str, Metric] = {
    "neg_log_loss": neg_log_loss,
    "accuracy": accuracy,
    "auc": auc,
    "neg_rmse": neg_rmse,
}


def class_auc(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the exact one-vs-rest ``auc`` per ``class_no``.

    Tied probabilities are aggregated, then bucketed by global quantiles. Concordant pairs are
    counted within each bucket and then across bucket totals, so no single task has to sort an
    entire group.
    """
    group_cols = [*by, "class_no"]
    exploded_df = _explode_classes(predictions, by)
    counts_df = _with_quantile_bucket(
        exploded_df.groupBy(*group_cols, "p").agg(*_class_counts()), exploded_df
    )
    buckets_df = _count_concordant_pairs(
        _with_tie_credit(counts_df), [*group_cols, "span"], "p"
    )
    return _count_concordant_pairs(buckets_df, group_cols, "span").selectExpr(
        *group_cols,
        "positives",
        "negatives",
        "try_divide(wins, double(positives) * negatives) AS auc",
    )


def approx_class_auc(
    predictions: DataFrame, by: Sequence[str], error: float = 0.004
) -> DataFrame:
    """Approximate ``class_auc`` to within ``error`` in one pass using mergeable quantile sketches.

    The positive and negative distributions are approximated by evenly spaced quantiles. Each has a
    rank error of at most ``error / 2``, however skewed the probabilities are, and the AUC error is
    bounded by the sum of the two.
    """
    group_cols = [*by, "class_no"]
    n_quantiles = round(2 / error)
    precision = round(4 / error)
    levels = (
        f"array({', '.join(f'{(i + 0.5) / n_quantiles}D' for i in range(n_quantiles))})"
    )
    sketches_df = (
        _explode_classes(predictions, by)
        .groupBy(*group_cols, "positive")
        .agg(
            count("*").alias("n"),
            expr(f"percentile_approx(p, {levels}, {precision}) AS q"),
        )
    )
    counts_df = (
        sketches_df.repartition(*group_cols)
        .selectExpr(*group_cols, "positive", "n", "explode(q) AS p")
        .groupBy(*group_cols, "p")
        .agg(*_class_counts("n"))
    )
    return _count_concordant_pairs(
        _with_tie_credit(counts_df), group_cols, "p"
    ).selectExpr(
        *group_cols,
        f"positives DIV {n_quantiles} AS positives",
        f"negatives DIV {n_quantiles} AS negatives",
        "try_divide(wins, double(positives) * negatives) AS auc",
    )


def _explode_classes(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    exploded_df = predictions.selectExpr(
        *by, "true_class", "posexplode(probs) AS (class_no, p)"
    )
    return exploded_df.selectExpr(
        *by, "class_no", "p", "class_no = true_class AS positive"
    )


def _with_quantile_bucket(df: DataFrame, probs_df: DataFrame) -> DataFrame:
    """Binary search ``p`` into a quantile bucket (``span``), about one per shuffle partition."""
    n_steps = int(
        probs_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ).bit_length()
    n_buckets = 1 << n_steps
    bounds = probs_df.approxQuantile(
        "p", [n / n_buckets for n in range(n_buckets)], 0.25 / n_buckets
    )
    bounds_array = split(lit(",".join(map(repr, bounds or [0.0]))), ",").cast(
        "array<double>"
    )
    df = df.withColumn("span", lit(0))
    bucket = col("span")
    for step in reversed(range(n_steps)):
        is_above = col("p") >= get(bounds_array, bucket + (1 << step))
        df = df.withColumn("span", bucket + when(is_above, 1 << step).otherwise(0))
    return df


def _class_counts(weight: str = "1") -> list[Column]:
    return [
        expr(f"sum(IF(positive, {weight}, 0)) AS positives"),
        expr(f"sum(IF(positive, 0, {weight})) AS negatives"),
    ]


def _with_tie_credit(counts_df: DataFrame) -> DataFrame:
    return counts_df.selectExpr("*", "double(positives) * negatives / 2 AS wins")


def _count_concordant_pairs(
    df: DataFrame, group_cols: list[str], order_by: str
) -> DataFrame:
    """Merge ordered buckets, pairing each one's positives with all negatives in lower buckets."""
    preceding_window = (
        Window.partitionBy(group_cols)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.withColumn("beaten", F.sum("negatives").over(preceding_window))
        .groupBy(group_cols)
        .agg(
            expr("sum(wins + double(positives) * coalesce(beaten, 0)) AS wins"),
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
        )
    )
