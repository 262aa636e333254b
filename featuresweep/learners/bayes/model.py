"""Naive Bayes backed by a count table, with distributed fitting, cross-validation and scoring."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from featuresweep.learners.bayes.likelihood import (
    BayesParams,
    FeatureCountBatch,
    ClassTotals,
    sum_true_class_log_probs,
)
from featuresweep.learners.dataset import Dataset
from featuresweep.learners.numeric import to_list_array, softmax
from featuresweep.learners.sharding import compute_shard_count, compute_task_count
from featuresweep.operators.matrix import FeatureLayout
from featuresweep.sources.tables import create_literal_dataframe
from featuresweep.sources.workspace import materialize, write_table

ShardTask = Callable[[pa.Table, pa.Table], pa.Table]

# Shard size multiplier. Counts are copied to every shard that needs them, so use larger shards.
_SHARD_FACTOR = 4

_COUNTS_SCHEMA = "feature_index bigint, tallies array<struct<fold: int, label: int, devices: bigint>>"
_SUMMARY_SCHEMA = """classes array<string>, blocks array<string>, widths array<bigint>,
    powers array<double>, alpha double, rows array<array<bigint>>,
    entries array<array<array<bigint>>>"""
_LOG_SUMS_SCHEMA = pa.schema(
    {
        "fold": pa.int32(),
        "outer_fold": pa.int32(),
        "n": pa.int64(),
        "candidate_no": pa.list_(pa.int32()),
        "log_sum": pa.list_(pa.float64()),
    }
)


@dataclass(frozen=True)
class NaiveBayes:
    """Naive Bayes model whose ``counts`` table holds device counts by feature, fold and label."""

    counts: DataFrame
    classes: list[str]
    totals: ClassTotals

    @classmethod
    def fit(cls, dataset: Dataset) -> Self:
        """Fit the model by aggregating feature counts per fold and label."""
        counts = materialize(
            dataset.rows.selectExpr(
                "explode(indices) AS feature_index", "fold", "label"
            )
            .groupBy("feature_index", "fold", "label")
            .agg(count("*").alias("devices"))
            .repartition("feature_index")
            .groupBy("feature_index")
            .agg(expr("collect_list(struct(fold, label, devices)) AS tallies"))
        )
        block_counts = (
            counts.withColumn("block", dataset.layout.locate("feature_index")["block"])
            .selectExpr("block", "inline(tallies)")
            .groupBy("block", "fold", "label")
            .sum("devices")
        )
        blocks = list(dataset.layout.spans)
        entry_counts = np.zeros((len(blocks), *dataset.counts.shape), int)
        for block, fold, label, n in block_counts.collect():
            entry_counts[blocks.index(block), fold, label] = n
        return cls(
            counts,
            dataset.classes,
            ClassTotals(dataset.layout, dataset.counts, entry_counts),
        )

    def cross_validate(
        self, dataset: Dataset, candidates: Sequence[BayesParams], nested: bool = False
    ) -> DataFrame:
        """Return ``n_rows`` and ``score`` (negative log loss) per ``candidate_no`` and ``fold``.

        Each fit holds out ``fold`` and ``outer_fold``. These are equal unless ``nested`` is set,
        which evaluates every pair of non-empty folds. Fits with no training rows are skipped.
        """
        task = _make_fold_scorer(
            self.totals, list(dataset.fold_sizes), candidates, nested
        )
        return (
            self._per_shard(
                dataset.rows, dataset.cells, task, from_arrow_schema(_LOG_SUMS_SCHEMA)
            )
            .selectExpr(
                "fold", "outer_fold", "n", "inline(arrays_zip(candidate_no, log_sum))"
            )
            .groupBy("candidate_no", "fold", "outer_fold")
            .agg(F.sum("n").alias("n_rows"), expr("sum(log_sum) / sum(n) AS score"))
        )

    def predict(self, df: DataFrame, n_cells: int, params: BayesParams) -> DataFrame:
        """Replace ``indices`` with ``probs`` fit on all folds; ``n_cells`` is the input size."""
        totals = self.totals
        folds = list(range(len(self.totals.rows)))

        def predict_shard(rows: pa.Table, counts: pa.Table) -> pa.Table:
            terms = FeatureCountBatch(totals, rows, counts).log_terms(folds, params)
            logits = (terms * params.weights(totals.layout)).sum(axis=2)
            passthrough = rows.drop_columns(["indices", "shard"])
            return passthrough.append_column("probs", to_list_array(softmax(logits).T))

        unscored_df = df.drop("indices").withColumn(
            "probs", lit(None).cast("array<double>")
        )
        return (
            self._per_shard(df, n_cells, predict_shard, unscored_df.schema)
            if self.classes
            else unscored_df
        )

    def save(self, path: str, params: BayesParams) -> None:
        """Save the model and the hyperparameters to use for prediction."""
        spark = self.counts.sparkSession
        totals = self.totals
        summary = (
            self.classes,
            list(totals.layout.spans),
            [len(span) for span in totals.layout.spans.values()],
            [params.powers.get(block) for block in totals.layout.spans],
            params.alpha,
            totals.rows.tolist(),
            totals.entries.tolist(),
        )
        write_table(self.counts, f"{path}/counts")
        write_table(
            create_literal_dataframe(spark, [summary], _SUMMARY_SCHEMA),
            f"{path}/summary",
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> tuple[Self, BayesParams]:
        """Load a saved model and its hyperparameters."""
        (summary,) = (
            spark.read.schema(_SUMMARY_SCHEMA).parquet(f"{path}/summary").collect()
        )
        classes, blocks, widths, powers, alpha, rows, entries = summary
        totals = ClassTotals(
            FeatureLayout.of(dict(zip(blocks, widths))),
            np.array(rows),
            np.array(entries),
        )
        block_powers = {
            block: power for block, power in zip(blocks, powers) if power is not None
        }
        counts = spark.read.schema(_COUNTS_SCHEMA).parquet(f"{path}/counts")
        return cls(counts, classes, totals), BayesParams(alpha, block_powers)

    def _per_shard(
        self, df: DataFrame, n_cells: int, task: ShardTask, schema: StructType
    ) -> DataFrame:
        """Cogroup each shard of rows with the counts for its features and apply ``task``."""
        spark = df.sparkSession
        n_tasks = compute_task_count(spark, n_cells)
        n_shards = max(n_tasks, compute_shard_count(spark, n_cells // _SHARD_FACTOR))
        shard_expr = f"int(pmod(xxhash64(device_id), {n_shards})) AS shard"
        sharded_rows = df.selectExpr("*", shard_expr).repartitionById(n_tasks, "shard")
        sharded_counts = (
            sharded_rows.selectExpr(
                "shard AS for_shard", "explode(indices) AS feature_index"
            )
            .distinct()
            .join(self.counts, "feature_index")
            .repartitionById(n_tasks, "for_shard")
        )
        shards = sharded_rows.groupBy("shard").cogroup(
            sharded_counts.groupBy("for_shard")
        )
        return shards.applyInArrow(task, schema)


def _make_fold_scorer(
    totals: ClassTotals,
    folds: list[int],
    candidates: Sequence[BayesParams],
    nested: bool,
) -> ShardTask:
    # Group candidates that differ only in their powers so they can reuse the same likelihoods.
    ids_by_key = {}
    for candidate_id, params in enumerate(candidates):
        ids_by_key.setdefault((params.alpha, frozenset(params.powers)), []).append(
            candidate_id
        )
    candidate_groups = [(candidates[ids[0]], ids) for ids in ids_by_key.values()]
    weights = np.array([params.weights(totals.layout) for params in candidates])

    def score_shard(rows: pa.Table, counts: pa.Table) -> pa.Table:
        results = []
        for fold in rows["fold"].unique().to_pylist():
            held_out = rows.filter(pc.equal(rows["fold"], fold))
            batch = FeatureCountBatch(totals, held_out, counts)
            labels = held_out["label"].to_numpy()
            for outer_fold in folds if nested else [fold]:
                train_folds = [
                    other for other in folds if other not in (fold, outer_fold)
                ]
                for params, candidate_ids in candidate_groups if train_folds else []:
                    terms = batch.log_terms(train_folds, params)
                    sums = sum_true_class_log_probs(
                        terms, labels, weights[candidate_ids]
                    )
                    results.append((fold, outer_fold, len(labels), candidate_ids, sums))
        return pa.Table.from_pylist(
            [dict(zip(_LOG_SUMS_SCHEMA.names, row)) for row in results],
            _LOG_SUMS_SCHEMA,
        )

    return score_shard
