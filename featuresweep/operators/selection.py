"""Aggregate cross-validation scores and select the best candidates. Higher is always better."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, max_by, min_by, struct

from featuresweep.functions.scores import TIE_TOLERANCE, is_finite
from featuresweep.operators import grids

FIT_KEY = ["run_id", "candidate_no", "fold"]


def summarize_fold_scores(
    scores_df: DataFrame, by: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Compute the count, unweighted mean and population standard deviation of fold scores."""
    return (
        scores_df.filter("score IS NOT NULL")
        .groupBy(*by)
        .agg(
            expr("int(count(*)) AS folds"),
            expr("avg(score) AS mean_score"),
            expr("stddev_pop(score) AS std_score"),
            *agg_exprs,
        )
    )


def select_best_candidates(
    summary_df: DataFrame, by: Sequence[str], tolerance: float = TIE_TOLERANCE
) -> DataFrame:
    """Select each group's lowest ``candidate_no`` whose mean is within ``tolerance`` of the best.

    Adds the group size as ``candidates``. Groups can be very large, so each slice is first pruned
    to rows that are within tolerance of the slice's best and score higher than all preceding rows.
    """
    slice_window = Window.partitionBy(*by, "_slice")
    preceding_window = slice_window.orderBy("candidate_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    pruned_df = (
        summary_df.withColumn("_slice", grids.slice_no())
        .withColumns(
            {
                "_earlier": F.max("mean_score").over(preceding_window),
                "_best": F.max("mean_score").over(slice_window),
                "_size": count("*").over(slice_window),
            }
        )
        .filter(
            f"mean_score >= _best - {tolerance}D AND (mean_score > _earlier) IS NOT FALSE"
        )
    )
    group_window = Window.partitionBy(*by)
    # Exactly one remaining row per slice has its best mean, so each slice's size is counted once.
    group_size = (
        F.sum(expr("IF(mean_score = _best, _size, 0)"))
        .over(group_window)
        .alias("candidates")
    )
    row_struct = struct(*summary_df.columns, "candidates")
    return (
        pruned_df.select(
            *summary_df.columns,
            group_size,
            F.max("mean_score").over(group_window).alias("_top"),
        )
        .filter(f"mean_score >= _top - {tolerance}D")
        .groupBy(*by)
        .agg(min_by(row_struct, "candidate_no").alias("_winner"))
        .select("_winner.*")
    )


def get_latest_valid_fits(fit_log: DataFrame) -> DataFrame:
    """Return the latest attempt with a finite score for each run, candidate and fold."""
    return (
        fit_log.filter(is_finite("score"))
        .groupBy(FIT_KEY)
        .agg(*[max_by(name, "fit_id").alias(name) for name in ("score", "n_rows")])
    )


def complete_candidates(fits_df: DataFrame, spaces_df: DataFrame) -> DataFrame:
    """Summarize the candidates that have a score for every fold of their search."""
    valid_df = fits_df.join(
        spaces_df.select("run_id", "metric", "n_folds"), "run_id"
    ).filter("fold >= 0 AND fold < n_folds")
    summary_df = summarize_fold_scores(
        valid_df, ["run_id", "metric", "n_folds", "candidate_no"]
    )
    return summary_df.filter("folds = n_folds").drop("folds", "n_folds")


def get_search_results(spaces_df: DataFrame, fit_log: DataFrame) -> DataFrame:
    """Return the fully scored candidates in each search's grids, with their parameter choices."""
    return grids.with_choices(
        complete_candidates(get_latest_valid_fits(fit_log), spaces_df), spaces_df
    )
