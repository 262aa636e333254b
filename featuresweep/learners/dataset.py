"""Labelled feature rows with fold assignments, the common input format for all learners."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from featuresweep.learners.sharding import stage_rows
from featuresweep.operators import cohorts
from featuresweep.operators.matrix import FeatureSpace, FeatureLayout
from featuresweep.session import run_concurrently
from featuresweep.sources.tables import Tables

# Limit the class count because models keep per-class state in every task.
MAX_CLASSES = 1_000


@dataclass(frozen=True)
class Dataset:
    """Materialized ``rows`` (``device_id``, ``label``, ``fold``, ``indices``) with size metadata.

    ``classes`` holds the class name for each label, ``counts[fold, label]`` holds the row counts,
    and ``cells`` is the data size reported by ``stage_rows``.
    """

    rows: DataFrame
    layout: FeatureLayout
    classes: list
    counts: np.ndarray
    cells: int

    @classmethod
    def store(
        cls,
        df: DataFrame,
        layout: FeatureLayout,
        class_sizes: dict,
        n_folds: int = cohorts.N_FOLDS,
    ) -> Self:
        """Materialize a dataset from the rows and class sizes returned by ``assign_folds``."""
        if len(class_sizes) > MAX_CLASSES:
            raise ValueError(
                f"Training takes at most {MAX_CLASSES} classes: {len(class_sizes)}."
            )
        staged_df, n_cells = stage_rows(df, len(class_sizes))
        fold_sizes_by_class = [
            cohorts.fold_sizes(size, n_folds) for size in class_sizes.values()
        ]
        counts = np.array(fold_sizes_by_class, int).reshape(-1, n_folds).T
        return cls(staged_df, layout, list(class_sizes), counts, n_cells)

    @classmethod
    def from_matrix(
        cls,
        matrix: DataFrame,
        layout: FeatureLayout,
        target_col: str,
        order_by: str,
        n_folds: int = cohorts.N_FOLDS,
    ) -> Self:
        """Split a DataFrame with ``device_id``, ``indices`` and a target into stratified folds."""
        assignment = cohorts.assign_folds(matrix, target_col, order_by, n_folds)
        return cls.store(assignment.rows, layout, assignment.sizes, n_folds)

    @property
    def fold_sizes(self) -> dict[int, int]:
        """The row count of each non-empty fold."""
        return {fold: int(n) for fold, n in enumerate(self.counts.sum(axis=1)) if n}

    @property
    def n_rows(self) -> int:
        """The total row count across all folds."""
        return int(self.counts.sum())

    @cached_property
    def fingerprint(self) -> str:
        """An order-independent digest that changes when any row changes."""
        row_hash = "xxhash64(device_id, label, fold, indices)"
        digest = self.rows.selectExpr(f"sum(CAST({row_hash} AS decimal(38)))").first()[
            0
        ]
        return f"{self.layout.width}_{self.n_rows}_{digest}"


def build_training_data(
    spark: SparkSession,
    tables: Tables,
    devices: DataFrame | None = None,
    target_col: str = "demo_group",
    n_folds: int = cohorts.N_FOLDS,
) -> tuple[FeatureSpace, Dataset]:
    """Fit the feature space and build a dataset of labelled devices (default: the training set)."""
    if devices is None:
        devices = tables["gender_age_train"].select("device_id", "file_pos", target_col)
    feature_space, assignment, _ = run_concurrently(
        spark,
        [
            lambda: FeatureSpace.fit(spark, tables),
            lambda: cohorts.assign_folds(devices, target_col, n_folds=n_folds),
            lambda: cohorts.require_unique_keys(tables),
        ],
    )
    rows = feature_space.rows(assignment.rows.drop("file_pos", target_col))
    return feature_space, Dataset.store(
        rows, feature_space.layout, assignment.sizes, n_folds
    )
