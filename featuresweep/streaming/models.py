"""Streaming jobs that track running hyperparameter searches and score incoming devices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, when

from featuresweep.functions import scores
from featuresweep.learners.bayes.likelihood import BayesParams
from featuresweep.learners.bayes.model import NaiveBayes
from featuresweep.learners.dataset import build_training_data
from featuresweep.operators import links, selection
from featuresweep.operators.matrix import BLOCKS, encode_devices
from featuresweep.operators.traits import DeviceTraits
from featuresweep.session import run_concurrently, job
from featuresweep.sources.stored import UpsertTable, StoredTable
from featuresweep.sources.tables import TableFolder, read_table
from featuresweep.sources.workspace import (
    create_marker,
    list_file_names,
    resolve_output_folder,
    materialize_with_size,
    write_table,
)
from featuresweep.streaming.runner import (
    cached,
    deduplicate_stream,
    read_stream,
    run_batches,
)


@job
def stream_sweep_leaderboard(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each search's attempts, failures and best candidate from the fit log.

    The leaderboard has one row per search, updated when one of its fits arrives. A candidate is
    ranked only once all its folds have a finite score.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    search_spaces = read_table(spark, input_dir, "search_spaces")
    fits = UpsertTable(
        spark,
        f"{output_dir}/fit_status",
        "run_id bigint, candidate_no int, fold int, attempts bigint, failures bigint, "
        "counted struct<fit_id: bigint, score: double>",
        key=selection.FIT_KEY,
        merge={"attempts": F.sum, "failures": F.sum, "counted": F.max},
    )
    leaderboard = UpsertTable(
        spark,
        f"{output_dir}/leaderboard",
        "run_id bigint, attempts bigint, failures bigint, complete_candidates bigint, "
        "best_candidate_no int, best_score double",
        key=["run_id"],
    )

    def process_batch(batch: DataFrame, load_name: str) -> None:
        with cached(batch):
            is_valid = scores.is_finite("score")
            attempts = batch.select(
                *selection.FIT_KEY,
                lit(1).alias("attempts"),
                (~is_valid).cast("int").alias("failures"),
                when(is_valid, struct("fit_id", "score")).alias("counted"),
            )
            fits.upsert(fits.combine(attempts), load_name)
            updated_run_fits = fits.read().join(
                batch.select("run_id").distinct(), "run_id", "left_semi"
            )
            leaderboard.upsert(
                _build_leaderboard(
                    updated_run_fits.select("*", "counted.score"), search_spaces
                ),
                load_name,
            )

    fit_log = read_stream(spark, input_dir, "fit_log").select(
        "fit_id", *selection.FIT_KEY, "score"
    )
    return run_batches(deduplicate_stream(fit_log), leaderboard, process_batch)


@job
def stream_score_devices(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    alpha: float = 0.1,
    weight: float = 0.1,
) -> DataFrame:
    """Predict the group of incoming test devices using a saved model and precomputed features.

    The first run fits a naive Bayes model and saves it with its feature columns and the features of
    every known device, since any of them may arrive later. Devices without precomputed features are
    encoded with the saved columns, using the phone and event data available when they arrive.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    scorer_dir = f"{output_dir}/scorer"
    if "_READY" not in list_file_names(spark, scorer_dir):
        _save_scorer(spark, input_dir, BayesParams.tempered(alpha, weight), scorer_dir)
    model, params = NaiveBayes.load(spark, f"{scorer_dir}/model")
    features = spark.read.schema("device_id bigint, indices array<bigint>").parquet(
        f"{scorer_dir}/features"
    )
    predictions = StoredTable(
        spark,
        f"{output_dir}/device_predictions",
        "device_id bigint, predicted_group string, probability double, features int",
    )

    def process_batch(devices: DataFrame, load_name: str) -> None:
        # A semi-join lets Spark broadcast a small batch instead of shuffling the stored features.
        batch_features = features.join(devices, "device_id", "left_semi")
        new_devices, n_new_devices = materialize_with_size(
            devices.join(batch_features, "device_id", "left_anti").distinct()
        )
        if n_new_devices:
            tables = links.of_devices(TableFolder(spark, input_dir), new_devices)
            feature_columns = spark.read.parquet(f"{scorer_dir}/feature_columns")
            encoded = encode_devices(
                new_devices, DeviceTraits.of(spark, tables, BLOCKS), feature_columns
            )
            batch_features = batch_features.union(encoded)
        model_input = devices.join(batch_features, "device_id").selectExpr(
            "*", "size(indices) AS features"
        )
        with cached(model_input):
            (n_cells,) = model_input.selectExpr(
                f"coalesce(sum(features + {len(model.classes)}), 0)"
            ).first()
            scored = model.predict(model_input, n_cells, params)
            prediction_columns = scores.top_prediction_columns(model.classes)
            predictions.append(
                scored.select("device_id", *prediction_columns, "features"), load_name
            )

    device_stream = read_stream(spark, input_dir, "gender_age_test").select("device_id")
    return run_batches(device_stream, predictions, process_batch)


def _save_scorer(
    spark: SparkSession, input_dir: str, params: BayesParams, folder: str
) -> None:
    feature_space, training_data = build_training_data(
        spark, TableFolder(spark, input_dir)
    )
    known_devices = feature_space.traits.of_devices().select("device_id").distinct()
    run_concurrently(
        spark,
        [
            lambda: NaiveBayes.fit(training_data).save(f"{folder}/model", params),
            lambda: write_table(
                feature_space.rows(known_devices), f"{folder}/features"
            ),
            lambda: write_table(feature_space.columns(), f"{folder}/feature_columns"),
        ],
    )
    create_marker(spark, f"{folder}/_READY")


def _build_leaderboard(fits: DataFrame, search_spaces: DataFrame) -> DataFrame:
    progress = fits.groupBy("run_id").agg(
        *[F.sum(c).alias(c) for c in ("attempts", "failures")]
    )
    best_candidates = selection.select_best_candidates(
        selection.complete_candidates(fits, search_spaces), ["run_id"]
    )
    return (
        progress.join(search_spaces, "run_id", "left_semi")
        .join(best_candidates, "run_id", "left")
        .selectExpr(
            *progress.columns,
            "coalesce(candidates, 0) AS complete_candidates",
            "candidate_no AS best_candidate_no",
            "mean_score AS best_score",
        )
    )
