"""Test the subspace similarity join against brute-force pairwise cosine similarity."""

from collections import Counter
from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest

from featuresweep.llm import embedding_dedup
from featuresweep.llm.embedding_dedup import deduplicate_embeddings
from featuresweep.sources.tables import create_literal_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpora import find_connected_components, with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<double>, label int"
SETTINGS = {
    "standard": (64, 0.98, {}),
    "uneven blocks": (13, 0.9, {"block_size": 5}),
}


def make_clustered_embeddings(dimensions: int, min_cosine: float) -> np.ndarray:
    """Generate clusters with pairwise similarities on both sides of the threshold.

    Includes duplicates and one skewed cluster with about a third of the rows.
    """
    rng = np.random.default_rng(5)
    centroids = rng.standard_normal((60, dimensions))
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    noise = rng.standard_normal((600, dimensions)) * np.sqrt(
        1.3 * (1 - min_cosine) / dimensions
    )
    vectors = centroids[rng.integers(-30, 60, 600).clip(0)] + noise
    return np.vstack([vectors, vectors[:40], vectors[:20] * 1e-3, vectors[[3] * 50]])


@pytest.mark.parametrize("name", SETTINGS)
def test_deduplication_matches_brute_force(
    spark, as_if_large, monkeypatch, side_by_side, name
):
    def check(name):
        dimensions, min_cosine, options = SETTINGS[name]
        vectors = make_clustered_embeddings(dimensions, min_cosine)
        labels = np.arange(len(vectors)) % 10 // 8
        ids = range(len(vectors))
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        adjacency = (unit_vectors @ unit_vectors.T >= min_cosine) & (
            labels[:, None] == labels
        )
        roots = find_connected_components(ids, np.argwhere(adjacency).tolist())
        expected = [
            (n, int(adjacency[n].sum()) - 1, roots[n], roots[n] == n) for n in ids
        ]

        df = create_literal_dataframe(
            spark, list(zip(ids, vectors.tolist(), labels.tolist())), SCHEMA
        )
        df = with_conflicting_columns(df)
        result_df = deduplicate_embeddings(
            df, min_cosine, label_column="label", **options
        )
        assert_same_rows(result_df.collect(), expected)

    monkeypatch.setattr(embedding_dedup, "_CELL_POINTS", 30)
    side_by_side(check)


def get_moves_by_cell(
    points: np.ndarray, fineness: list[int]
) -> dict[tuple[int, int, int], int]:
    """Return the ``moves`` bitmask for each (node, block, bucket) in a single batch of points."""
    columns = {"node": range(len(points)), "space": fineness, "fineness": fineness}
    batch = pa.record_batch(columns | {"point": list(points.astype(np.int16))})
    cells = pa.Table.from_batches(
        embedding_dedup._SimilaritySearch(0.98, 8).grid_cells([batch])
    )
    return {(c["node"], c["block"], c["bucket"]): c["moves"] for c in cells.to_pylist()}


@pytest.mark.parametrize("fineness", [-3, 2, 8, 11, 40])
def test_nearby_points_pair_in_exactly_one_cell_regardless_of_batching(fineness):
    rng = np.random.default_rng(12)
    points = rng.normal(0, 6000, (50, 8))
    shifts = rng.standard_normal((50, 8)) ** 3
    shifts *= (
        0.2 * embedding_dedup._UNIT / np.linalg.norm(shifts, axis=1, keepdims=True)
    )
    base_moves = get_moves_by_cell(points, [fineness] * 50)
    mixed_moves = get_moves_by_cell(
        np.vstack([points + shifts, points[:1]]), [fineness] * 50 + [9]
    )
    pair_counts = Counter(
        key[0]
        for key in base_moves.keys() & mixed_moves
        if not base_moves[key] & mixed_moves[key]
    )
    assert pair_counts == Counter(range(50))


def test_handles_edge_case_rows(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [1.0, inf]] * 2
    rows = [(n, vector, 0) for n, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0, 0.0], 0)]
    rows += [(None, [1.0, 0.0], 0)]
    singletons = [(n, 0, n, True) for n, _, _ in rows]
    # The cosine similarity of the last two vectors with (1, 0) is exactly the threshold.
    rows += [(31, [1.0, 0.0], 0)] * 2 + [
        (30, [4.0, 3.0], 0),
        (32, [2.0**902, -3 * 2.0**900], 0),
    ]
    result_df = deduplicate_embeddings(
        create_literal_dataframe(spark, rows, SCHEMA), 0.8, label_column="label"
    )
    clustered = [
        (30, 2, 30, True),
        (31, 3, 30, False),
        (31, 3, 30, False),
        (32, 2, 30, False),
    ]
    assert_same_rows(result_df.collect(), singletons + clustered)


def test_handles_empty_input(spark):
    assert (
        deduplicate_embeddings(create_literal_dataframe(spark, [], SCHEMA)).collect()
        == []
    )
