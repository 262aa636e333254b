"""Training data for tests, as dense arrays for reference implementations and as Spark datasets."""

from typing import NamedTuple

import numpy as np

from featuresweep.learners.dataset import Dataset
from featuresweep.operators.matrix import FeatureLayout
from featuresweep.plans.features_sql import DESIGN_MATRIX
from featuresweep.sources.tables import create_literal_dataframe
from tests.compare import run_sql


class DenseDataset(NamedTuple):
    ids: np.ndarray
    x: np.ndarray
    y: np.ndarray
    folds: np.ndarray


def random_dataset(
    spark, n_rows: int = 240, n_features: int = 40, n_classes: int = 3
) -> Dataset:
    """Generate a random dataset whose features depend on the class.

    Includes duplicate and complementary columns, empty rows, and a column set in all non-empty rows.
    """
    rng = np.random.default_rng(1)
    y = rng.integers(n_classes, size=n_rows)
    x = rng.random((n_rows, n_features)) < (rng.random((n_classes, n_features)) ** 3)[y]
    x[:, 7], x[:, 8], x[:, 9] = x[:, 3], ~x[:, 3], True
    x[:5] = False
    rows = [
        (i * 2**50 - 7, int(y[i]), np.flatnonzero(x[i]).tolist()) for i in range(n_rows)
    ]
    matrix_df = create_literal_dataframe(
        spark, rows, "device_id bigint, target int, indices array<bigint>"
    )
    return Dataset.from_matrix(
        matrix_df,
        FeatureLayout.of({"all": n_features}),
        "target",
        "device_id",
        n_folds=3,
    )


def to_dense(data: Dataset) -> DenseDataset:
    rows = data.rows.select("device_id", "indices", "label", "fold").collect()
    return _rows_to_dense(rows, data.layout.width)


def dense_from_sql(
    data_dir: str, target: str, stratum: str, condition: str, n_folds: int = 5
) -> DenseDataset:
    """Load the training rows matching a condition with DuckDB, independently of the Spark jobs."""
    table = run_sql(
        f"""SELECT device_id, [i::INT FOR i IN string_split(indices, ',') IF i <> ''] AS ones,
                   {target} AS y, ntile({n_folds}) OVER (PARTITION BY {stratum} ORDER BY row_id) - 1,
                   width
            FROM ({DESIGN_MATRIX}) JOIN gender_age_train USING (device_id)
            WHERE split = 'train' AND {condition}""",
        data_dir,
    )
    *columns, widths = table.to_pydict().values()
    return _rows_to_dense(list(zip(*columns)), widths[0])


def softmax(margins: np.ndarray) -> np.ndarray:
    exp_margins = np.exp(margins - margins.max(axis=1, keepdims=True))
    return exp_margins / exp_margins.sum(axis=1, keepdims=True)


def mean_log_likelihood(probabilities: np.ndarray, y: np.ndarray) -> float:
    return np.log(probabilities[np.arange(len(y)), y].clip(1e-15, 1 - 1e-15)).mean()


def compute_reference_metrics(
    probabilities: np.ndarray, y: np.ndarray
) -> dict[str, float]:
    one_hot = y[:, None] == np.arange(probabilities.shape[1])
    class_aucs = [
        (np.sign(p[is_positive, None] - p[~is_positive]).mean() + 1) / 2
        for p, is_positive in zip(probabilities.round(12).T, one_hot.T)
        if is_positive.any() and not is_positive.all()
    ]
    return {
        "neg_log_loss": mean_log_likelihood(probabilities, y),
        "accuracy": np.mean(probabilities.argmax(axis=1) == y),
        "auc": np.mean(class_aucs),
        "neg_rmse": -np.sqrt(np.mean((probabilities - one_hot) ** 2)),
    }


def _rows_to_dense(rows: list[tuple], n_features: int) -> DenseDataset:
    ids, indices, y, folds = zip(*sorted(rows))
    x = np.zeros((len(ids), n_features), bool)
    for dense_row, active_indices in zip(x, indices):
        dense_row[active_indices] = True
    return DenseDataset(np.array(ids), x, np.array(y), np.array(folds))
