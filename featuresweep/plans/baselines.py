"""Jobs for the count-based baselines (class prior, naive Bayes), which make large sweeps cheap."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, greatest, lit

from featuresweep.functions import scores
from featuresweep.learners.bayes.likelihood import BayesParams
from featuresweep.learners.bayes.model import NaiveBayes
from featuresweep.learners.dataset import Dataset, build_training_data
from featuresweep.learners.results import best_of, ranking
from featuresweep.learners.sharding import stage_rows
from featuresweep.operators import cohorts, selection
from featuresweep.operators.grids import build_candidate_table, expand_grids
from featuresweep.operators.matrix import BLOCKS
from featuresweep.session import run_concurrently, job
from featuresweep.sources.tables import (
    TableFolder,
    create_literal_dataframe,
    read_table,
)
from featuresweep.sources.workspace import materialize

BAYES_GRID = {"alpha": [0.1, 1, 10], "weight": [0.03, 0.1, 0.3, 1]}
# Maps each likelihood exponent in the wide grid to the feature blocks it applies to.
POWER_BLOCKS = {
    "w_app": ["app"],
    "w_label": ["label"],
    "w_phone": ["brand", "model"],
    "w_text": ["category", "word"],
    "w_time": ["weekday", "hour", "slot"],
}
WIDE_GRID = dict.fromkeys(POWER_BLOCKS, [0, 0.03, 0.1, 0.3, 1])


@job
def stratified_folds(
    spark: SparkSession, input_dir: str, n_folds: int = cohorts.N_FOLDS
) -> DataFrame:
    """Assign each labelled device a class code and a stratified fold, preserving file order.

    All learners use these folds, so their scores are comparable. There is no random shuffling:
    each class is split into contiguous ranges, with the larger ranges first.
    """
    train_df = read_table(spark, input_dir, "gender_age_train").drop("gender", "age")
    assignments = cohorts.assign_folds(train_df, "demo_group", n_folds=n_folds)
    return assignments.rows.select("device_id", "label", "fold")


@job
def prior_baseline_cv(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cross-validate the class-prior baseline, which every model should outperform.

    Fold sizes are derived from the class counts, which avoids ranking the devices.
    """
    n_folds = cohorts.N_FOLDS
    labelled_df = read_table(spark, input_dir, "gender_age_train").filter(
        "demo_group IS NOT NULL"
    )
    counts_df = (
        labelled_df.groupBy("demo_group")
        .count()
        .selectExpr("count", f"explode(sequence(0, {n_folds - 1})) AS fold")
        .selectExpr(
            "*", f"count DIV {n_folds} + int(fold < count % {n_folds}) AS held_out"
        )
    )
    size_exprs = [
        f"sum(IF(fold = {fold}, count - held_out, 0))" for fold in range(n_folds)
    ]
    train_size = get(
        counts_df.selectExpr(f"array({', '.join(size_exprs)})").scalar(), "fold"
    )
    log_p = scores.clipped_log(expr("count - held_out") / greatest(train_size, lit(1)))
    return (
        counts_df.filter("held_out > 0")
        .withColumn("log_p", log_p)
        .groupBy("fold")
        .agg(
            F.sum("held_out").alias("n_rows"),
            expr("sum(held_out * log_p) / sum(held_out) AS score"),
        )
    )


@job
def bayes_sweep(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run a grid search over naive Bayes smoothing and tempering and return all fold scores.

    It needs only one pass over the data, which makes it a good first model. Scores are negative
    log loss.
    """
    _, data = build_training_data(spark, TableFolder(spark, input_dir))
    fold_scores_df = NaiveBayes.fit(data).cross_validate(data, _bayes_candidates())
    results_df = fold_scores_df.join(
        build_candidate_table(spark, BAYES_GRID), "candidate_no"
    )
    return results_df.select("candidate_no", "fold", *BAYES_GRID, "n_rows", "score")


@job
def bayes_refit_predict(spark: SparkSession, input_dir: str) -> DataFrame:
    """Refit the best naive Bayes candidate and predict the group of every test device.

    Returns one row per test device, with the best candidate's number. Devices without features
    fall back to the class priors.
    """
    tables = TableFolder(spark, input_dir)
    space, data = build_training_data(spark, tables)
    test_df = space.rows(tables["gender_age_test"].select("device_id"))
    (model, best_index), (staged_df, cells) = run_concurrently(
        spark,
        [lambda: _fit_best_bayes(data), lambda: stage_rows(test_df, len(data.classes))],
    )
    predictions_df = model.predict(staged_df, cells, _bayes_candidates()[best_index])
    return predictions_df.select(
        "device_id",
        lit(best_index).alias("candidate_no"),
        *scores.top_prediction_columns(model.classes),
    )


@job
def wide_grid_sweep(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cross-validate 3,125 combinations of per-block exponents (15,625 fold scores) in one pass.

    The best combination shows how much weight to give the app, label, phone, text and time
    features. An exponent of 0 disables its blocks.
    """
    _, data = build_training_data(spark, TableFolder(spark, input_dir))
    candidates = [
        BayesParams(
            1, {block: w for name, w in weights.items() for block in POWER_BLOCKS[name]}
        )
        for weights in expand_grids(WIDE_GRID)
    ]
    fold_scores_df = NaiveBayes.fit(data).cross_validate(data, candidates)
    summary_df = selection.summarize_fold_scores(fold_scores_df, ["candidate_no"]).drop(
        "folds"
    )
    return build_candidate_table(spark, WIDE_GRID).join(summary_df, "candidate_no")


@job
def block_ablation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cross-validate with each feature block dropped; a negative ``change`` means the block helps.

    Naive Bayes is evaluated once with all blocks (``none``) and once without each, to find blocks
    that are not worth building.
    """
    _, data = build_training_data(spark, TableFolder(spark, input_dir))
    dropped_blocks = ["none", *BLOCKS]
    spans = data.layout.spans
    candidates = [
        BayesParams.tempered(0.1, 0.1, without=block) for block in dropped_blocks
    ]
    fold_scores_df = NaiveBayes.fit(data).cross_validate(data, candidates)
    summary_df = materialize(
        selection.summarize_fold_scores(fold_scores_df, ["candidate_no"])
    )
    candidates_df = create_literal_dataframe(
        spark,
        [
            (i, b, data.layout.width - len(spans.get(b, ())))
            for i, b in enumerate(dropped_blocks)
        ],
        "candidate_no int, dropped_block string, width bigint",
    )
    baseline = summary_df.filter("candidate_no = 0").agg(F.max("mean_score")).scalar()
    return candidates_df.join(summary_df, "candidate_no", "left").select(
        "dropped_block",
        "width",
        "mean_score",
        (col("mean_score") - baseline).alias("change"),
    )


@job
def nested_cv(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run nested cross-validation to get an unbiased performance estimate.

    The best score of a non-nested search is inflated by selection bias. Here ``inner_score``
    selects a candidate without the outer fold, and ``outer_score`` evaluates it on that fold.
    """
    _, data = build_training_data(spark, TableFolder(spark, input_dir))
    summary_df = (
        NaiveBayes.fit(data)
        .cross_validate(data, _bayes_candidates(), nested=True)
        .groupBy("outer_fold", "candidate_no")
        .agg(
            expr("avg(score) FILTER (WHERE fold != outer_fold) AS mean_score"),
            expr("max(score) FILTER (WHERE fold = outer_fold) AS outer_score"),
            expr("max(n_rows) FILTER (WHERE fold = outer_fold) AS n_rows"),
        )
    )
    return selection.select_best_candidates(summary_df, ["outer_fold"]).selectExpr(
        "outer_fold AS fold",
        "candidate_no",
        "n_rows",
        "mean_score AS inner_score",
        "outer_score",
    )


def _bayes_candidates() -> list[BayesParams]:
    return [BayesParams.tempered(**params) for params in expand_grids(BAYES_GRID)]


def _fit_best_bayes(data: Dataset) -> tuple[NaiveBayes, int]:
    model = NaiveBayes.fit(data)
    fold_scores_df = model.cross_validate(data, _bayes_candidates()).drop("outer_fold")
    return model, best_of(ranking(fold_scores_df.collect()))
