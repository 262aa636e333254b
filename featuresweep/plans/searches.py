"""Jobs that process hyperparameter search records: grids, fit logs, best candidates and reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, count, count_distinct, expr

from featuresweep.functions.scores import is_finite
from featuresweep.operators import grids, selection
from featuresweep.session import job
from featuresweep.sources import reports
from featuresweep.sources.tables import read_table
from featuresweep.sources.workspace import resolve_output_folder, materialize


@job
def param_grid(spark: SparkSession, input_dir: str) -> DataFrame:
    """Expand each submitted search space into its numbered candidates.

    ``candidate_no`` identifies the candidate in the fit log. Within a grid, parameters are ordered
    by name and the last varies fastest.
    """
    candidates = grids.candidates(read_table(spark, input_dir, "search_spaces"))
    return candidates.select("run_id", "candidate_no", "grid_no", "params")


@job
def cv_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and size-weighted mean of each candidate's fold scores.

    Uses the latest valid fit per fold; null, NaN and infinite scores are excluded as failed fits.
    Incomplete candidates are included, so check ``folds`` before comparing candidates.
    """
    fits = selection.get_latest_valid_fits(read_table(spark, input_dir, "fit_log"))
    weighted_fits = fits.selectExpr(
        "*", "IF(n_rows > 0, double(n_rows), NULL) AS weight"
    )
    weighted_score = expr("sum(score * weight) / sum(weight) AS weighted_score")
    return selection.summarize_fold_scores(
        weighted_fits, ["run_id", "candidate_no"], weighted_score
    )


@job
def best_candidate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select each search's best candidate among those scored on all folds.

    Ties in mean score, within rounding tolerance, are broken by lowest candidate number. Searches
    with no completed candidate are omitted.
    """
    return selection.select_best_candidates(
        _results(spark, input_dir), ["run_id"]
    ).selectExpr(
        "run_id",
        "metric",
        "candidate_no",
        "params",
        "mean_score",
        "candidates AS complete_candidates",
    )


@job
def write_sweep_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a text report for each search, then read back and return the report lines.

    A report lists the metric name, followed by each completed candidate's mean score, standard
    deviation and parameters. Existing reports are overwritten.
    """
    report_dir = f"{resolve_output_folder(spark, output_dir)}/sweep_reports"
    results = materialize(_results(spark, input_dir).drop("choices"))
    runs = read_table(spark, input_dir, "search_spaces")
    reports.write_reports(reports.report_lines(runs, results), report_dir)
    return reports.read_reports(spark, report_dir)


@job
def log_run_metrics(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log the best score and parameters of searches not yet logged, and return the metrics table.

    The table holds key-value rows, so that searches over different parameters can be compared in
    one place.
    """
    table = reports.run_metrics_table(spark, resolve_output_folder(spark, output_dir))
    reports.log_winners(
        table, selection.select_best_candidates(_results(spark, input_dir), ["run_id"])
    )
    return table.read()


@job
def pending_fits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the planned fits that have no finite score yet, with their failed attempt counts.

    Use this to resume interrupted searches. Returns one row per run, candidate and fold.
    """
    search_spaces = read_table(spark, input_dir, "search_spaces").filter("n_folds > 0")
    planned_fits = grids.candidates(search_spaces).selectExpr(
        "run_id", "candidate_no", "explode(sequence(0, n_folds - 1)) AS fold", "params"
    )
    attempts = (
        read_table(spark, input_dir, "fit_log")
        .groupBy(selection.FIT_KEY)
        .agg(
            bool_or(is_finite("score")).alias("done"),
            count_distinct("fit_id").alias("tries"),
        )
    )
    return (
        planned_fits.join(attempts, selection.FIT_KEY, "left")
        .filter("done IS NOT TRUE")
        .selectExpr(*planned_fits.columns, "coalesce(tries, 0) AS failed_attempts")
    )


@job
def param_effects(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize scores by hyperparameter value within each search, to guide the next grid.

    Returns one row per run, parameter and value, aggregated over the completed candidates using it.
    """
    choices = _results(spark, input_dir).selectExpr(
        "run_id", "mean_score", "inline(choices)"
    )
    return (
        choices.fillna("None", "choice")
        .groupBy("run_id", "param", "choice")
        .agg(
            count("*").alias("candidates"),
            avg("mean_score").alias("mean_score"),
            F.max("mean_score").alias("best_score"),
        )
    )


def _results(spark: SparkSession, input_dir: str) -> DataFrame:
    return selection.get_search_results(
        read_table(spark, input_dir, "search_spaces"),
        read_table(spark, input_dir, "fit_log"),
    )
