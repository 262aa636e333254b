"""Row-level expressions for model metrics, based on the ``true_class`` and ``probs`` columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    expr,
    get,
    greatest,
    least,
    lit,
    log,
)

# Clip probabilities away from 0 and 1 so a confident misclassification has a finite loss.
PROBABILITY_CLIP = 1e-15
# Scores and probabilities within this tolerance are tied, so summation order cannot break ties.
TIE_TOLERANCE = 1e-9


def clipped_log(probability: Column) -> Column:
    """Return the natural log of the clipped probability; its mean is the negative log loss."""
    lower_bound = lit(PROBABILITY_CLIP)
    upper_bound = lit(1 - PROBABILITY_CLIP)
    return log(least(greatest(probability, lower_bound), upper_bound))


def is_finite(score: Column | str) -> Column:
    """Return false for null, NaN and infinite scores. Spark orders NaN above infinity."""
    return coalesce(F.abs(score) < float("inf"), lit(False))


def is_valid_prediction() -> Column:
    """Check that ``true_class`` is a valid index into ``probs`` and all entries are in [0, 1]."""
    return expr(
        "(get(probs, true_class) IS NOT NULL AND forall(probs, p -> p >= 0 AND p <= 1)) IS TRUE"
    )


def true_class_log_prob() -> Column:
    """Return the clipped log probability of the true class."""
    return clipped_log(get("probs", "true_class"))


def predicted_class(tolerance: float = 0.0, probs: str = "probs") -> Column:
    """Return the first index whose probability is within ``tolerance`` of the maximum."""
    best_prob = array_max(probs)
    if tolerance:
        threshold = best_prob - tolerance
        best_prob = get(F.filter(probs, lambda p: p >= threshold), 0)
    return (array_position(probs, best_prob) - 1).cast("int")


def top_prediction_columns(classes: list[str]) -> list[Column]:
    """Return ``predicted_group`` and ``probability`` columns, breaking ties by class order."""
    label = predicted_class(TIE_TOLERANCE)
    return [
        get(lit(classes).cast("array<string>"), label).alias("predicted_group"),
        get("probs", label).alias("probability"),
    ]


def squared_error() -> Column:
    """Return the mean squared error between ``probs`` and the one-hot encoded true class."""
    return expr(
        """aggregate(transform(probs, (p, i) -> p - IF(i = true_class, 1, 0)), 0D,
                     (total, miss) -> total + miss * miss) / size(probs)"""
    )
