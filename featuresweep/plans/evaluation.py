"""Jobs that evaluate stored holdout predictions.

Rows are deduplicated before scoring. Rows with a missing or out-of-range class or probability
are excluded, and probabilities are not renormalized.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, lit, when

from featuresweep.functions import scores
from featuresweep.operators import links, metrics, selection
from featuresweep.session import job
from featuresweep.sources.tables import read_table

_CANDIDATE = ["sweep", "candidate_no"]
_FOLD = [*_CANDIDATE, "fold"]


@job
def fold_log_loss(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute negative log loss and the number of skipped invalid rows per candidate and fold.

    Probabilities are clipped away from 0 and 1, so scores are finite. Higher is better.
    """
    log_p = when(scores.is_valid_prediction(), scores.true_class_log_prob()).alias(
        "log_p"
    )
    predictions_df = read_table(spark, input_dir, "holdout_predictions").select(
        "device_id", *_FOLD, log_p
    )
    return (
        predictions_df.distinct()
        .groupBy(_FOLD)
        .agg(
            count("log_p").alias("n_rows"),
            expr("count_if(log_p IS NULL) AS skipped"),
            avg("log_p").alias("score"),
        )
    )


@job
def fold_accuracy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute accuracy per candidate and fold, breaking probability ties by lowest class index."""
    is_correct = (scores.predicted_class() == col("true_class")).alias("hit")
    return (
        _read_valid_predictions(spark, input_dir, is_correct)
        .groupBy(_FOLD)
        .agg(count("*").alias("n_rows"), count_if("hit").alias("correct"))
        .selectExpr("*", "correct / n_rows AS accuracy")
    )


@job
def fold_auc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC per candidate, fold and class.

    A tied positive-negative pair counts as 0.5. The AUC is null if a class has no positive or no
    negative rows.
    """
    return metrics.class_auc(
        _read_valid_predictions(spark, input_dir, "true_class", "probs"), _FOLD
    )


@job
def approx_pooled_auc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate AUC per candidate and class over all folds, within 0.004, without ranking rows."""
    return metrics.approx_class_auc(
        _read_valid_predictions(spark, input_dir, "true_class", "probs"), _CANDIDATE
    )


@job
def fold_rmse(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the RMSE of the predicted probabilities per candidate and fold.

    Probabilities are compared with the one-hot encoded true class. Lower is better.
    """
    errors_df = _read_valid_predictions(
        spark, input_dir, scores.squared_error().alias("error")
    )
    return errors_df.groupBy(_FOLD).agg(
        count("*").alias("n_rows"), expr("sqrt(avg(error)) AS rmse")
    )


@job
def best_by_metric(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select each sweep's best candidate by log loss, accuracy, AUC and RMSE.

    This shows whether the best candidate depends on the metric. Losses are negated so that a
    higher mean is better for all four.
    """
    predictions_df = _read_valid_predictions(spark, input_dir, "true_class", "probs")
    metric_columns = metrics.mean_metric_columns()
    fold_scores_df = (
        predictions_df.groupBy(_FOLD)
        .agg(*[score.alias(name) for name, score in metric_columns.items()])
        .unpivot(_FOLD, list(metric_columns), "metric", "score")
        .unionByName(
            metrics.auc(predictions_df, _FOLD).withColumn("metric", lit("auc"))
        )
    )
    summary_df = selection.summarize_fold_scores(
        fold_scores_df, ["sweep", "metric", "candidate_no"]
    )
    return selection.select_best_candidates(summary_df, ["sweep", "metric"]).drop(
        "folds", "candidates"
    )


@job
def confusion_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each candidate's confusion matrix over all folds.

    ``share`` is normalized by the row count of the true class.
    """
    predicted = scores.predicted_class().alias("predicted_class")
    predictions_df = _read_valid_predictions(spark, input_dir, "true_class", predicted)
    counts_df = predictions_df.groupBy(
        *_CANDIDATE, "true_class", "predicted_class"
    ).agg(count("*").alias("n_rows"))
    class_total = F.sum("n_rows").over(Window.partitionBy(*_CANDIDATE, "true_class"))
    return counts_df.withColumn("share", col("n_rows") / class_total)


@job
def log_loss_by_segment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute negative log loss by phone brand and by whether the device has any events.

    This reveals segments where a model underperforms despite a good overall score. An unknown
    brand is reported as an empty string.
    """
    phones_df = read_table(spark, input_dir, "phone_brand_device_model").drop(
        "device_model"
    )
    active_devices_df = (
        read_table(spark, input_dir, "device_events").select("device_id").distinct()
    )
    return (
        _read_valid_predictions(
            spark, input_dir, scores.true_class_log_prob().alias("log_p")
        )
        .join(links.get_first_phones(phones_df), "device_id", "left")
        .join(
            active_devices_df.withColumn("has_events", lit(True)), "device_id", "left"
        )
        .fillna({"phone_brand": "", "has_events": False})
        .groupBy(*_CANDIDATE, "phone_brand", "has_events")
        .agg(count("*").alias("n_rows"), avg("log_p").alias("score"))
    )


def _read_valid_predictions(
    spark: SparkSession, input_dir: str, *columns: Column | str
) -> DataFrame:
    """Read and deduplicate valid predictions, projecting columns first to reduce the shuffle."""
    valid_df = read_table(spark, input_dir, "holdout_predictions").filter(
        scores.is_valid_prediction()
    )
    return valid_df.select("device_id", *_FOLD, *columns).distinct()
