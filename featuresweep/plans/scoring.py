"""Jobs that apply a saved model to newer tables.

The model is loaded from ``model_dir``, as written by a tuning job or ``boosted_trees_fit``. If it
is unset, the default model is first trained on the input tables and saved. The seven newer tables
are read from ``newer_dir``, falling back to the packed ``later_`` snapshot in the input folder.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit, size

from featuresweep.learners.boosting.saved import SavedModel
from featuresweep.operators.metrics import METRICS
from featuresweep.plans import boosted
from featuresweep.session import job
from featuresweep.sources.snapshots import read_snapshot_tables
from featuresweep.sources.tables import TableFolder, Tables
from featuresweep.sources.workspace import (
    resolve_output_folder,
    materialize,
    write_table,
)


@job
def score_with_saved_model(
    spark: SparkSession,
    input_dir: str,
    model_dir: str | None = None,
    newer_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a saved model's predicted group probabilities for the test devices in newer tables.

    Devices are encoded with the model's vocabulary, without refitting. ``features`` counts a
    device's in-vocabulary values and ``unseen`` counts the rest, which indicates when to retrain.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    model = _model(spark, input_dir, model_dir, output_dir)
    tables = _load_scoring_tables(spark, input_dir, newer_dir)
    encoded = model.encode(tables["gender_age_test"].select("device_id"), tables)
    predictions = model.by_group(
        encoded.withColumn("features", size("indices"))
    ).select("device_id", "demo_group", "probability", "features", "unseen")
    return write_table(predictions, f"{output_dir}/predictions")


@job
def evaluate_saved_model(
    spark: SparkSession,
    input_dir: str,
    model_dir: str | None = None,
    newer_dir: str | None = None,
) -> DataFrame:
    """Compute all four metrics for a saved model on labelled devices outside its training set.

    ``baseline_score`` is the score from always predicting the training class priors. Devices whose
    group is unknown to the model are excluded and counted in ``unknown_group``.
    """
    model = _model(spark, input_dir, model_dir, resolve_output_folder(spark, None))
    tables = _load_scoring_tables(spark, input_dir, newer_dir)
    classes = model.table("classes")
    labelled = tables["gender_age_train"].select("device_id", "demo_group").dropna()
    holdout = labelled.join(model.table("trained_devices"), "device_id", "anti")
    devices = holdout.join(broadcast(classes), "demo_group", "left").select(
        "device_id", "label"
    )
    scored = model.with_probs(model.encode(devices, tables))
    scored = materialize(scored.selectExpr("label AS true_class", "probs"))
    n_rows, n_unknown = scored.selectExpr(
        "count(true_class)", "count_if(true_class IS NULL)"
    ).first()

    predictions = scored.filter("true_class IS NOT NULL").withColumn(
        "is_model", lit(True)
    )
    priors = lit([row.share for row in sorted(classes.collect())]).cast("array<double>")
    with_baseline = predictions.union(
        predictions.withColumns({"probs": priors, "is_model": lit(False)})
    )
    metric_dfs = [
        metric(with_baseline, ["is_model"]).selectExpr(
            f"'{name}' AS metric",
            f"{n_rows}L AS n_rows",
            f"{n_unknown}L AS unknown_group",
            "max(score) FILTER (WHERE is_model) AS score",
            "max(score) FILTER (WHERE NOT is_model) AS baseline_score",
        )
        for name, metric in METRICS.items()
    ]
    return reduce(DataFrame.union, metric_dfs)


def _model(
    spark: SparkSession, input_dir: str, given: str | None, otherwise: str
) -> SavedModel:
    if not given:
        boosted.boosted_trees_fit(spark, input_dir, otherwise)
    return SavedModel(spark, given or otherwise)


def _load_scoring_tables(
    spark: SparkSession, input_dir: str, newer_dir: str | None
) -> Tables:
    return (
        TableFolder(spark, newer_dir)
        if newer_dir
        else read_snapshot_tables(spark, input_dir)
    )
