"""Test the parity-sketch join against brute-force pairwise Jaccard similarity."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from featuresweep.llm import jaccard_join, parity_sketches
from featuresweep.llm.components import (
    connected_components,
    local_components,
    spanning_forest,
)
from featuresweep.llm.jaccard_join import cluster_by_jaccard
from featuresweep.llm.parity_sketches import ParitySketcher
from featuresweep.sources.tables import create_literal_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    documents,
    prose,
    find_connected_components,
    make_sample_texts,
)

SETTINGS = {"five words": (5, 0.8), "single words": (1, 0.5)}


def brute_force_jaccard_clusters(
    corpus: list[str | None], shingle_size: int, threshold: float
) -> list[tuple]:
    shingle_sets = []
    min_similarity = Fraction(str(threshold))
    for words in ((text or "").encode().lower().split() for text in corpus):
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and overlap >= min_similarity * (len(a) + len(b) - overlap)
    ]
    roots = find_connected_components(range(len(shingle_sets)), edges)
    return [(n, len(shingles), roots[n]) for n, shingles in enumerate(shingle_sets)]


def make_near_duplicate_texts() -> list[str | None]:
    """Generate exact duplicates and edited texts on both sides of the similarity threshold.

    Also includes a chain of cumulative edits and texts that share a passage.
    """
    rng = random.Random(6)

    def apply_random_edits(text: str, n_edits: int) -> str:
        words = text.split()
        for _ in range(n_edits):
            words[rng.randrange(len(words))] = prose(rng, rng.randrange(3))
        return " ".join(words)

    corpus = make_sample_texts()
    corpus += [apply_random_edits(corpus[-1], 500), "SAME\ttext,\ntwice"]
    for size in (3, 8, 20, 45, 60, 100, 150, 230, 400, 900):
        base = prose(rng, size)
        corpus += [
            base,
            *(
                apply_random_edits(base, rng.randint(0, 1 + size // 25))
                for _ in range(8)
            ),
        ]
    for _ in range(25):
        corpus.append(apply_random_edits(corpus[-1], 15))
    passage = prose(rng, 100)
    corpus += [f"{passage} {prose(rng, rng.randint(8, 30))}" for _ in range(80)]
    return rng.sample(corpus, len(corpus))


@pytest.mark.parametrize("name", SETTINGS)
def test_clusters_match_brute_force(
    spark, as_if_large, monkeypatch, side_by_side, name
):
    def check(name):
        result_df = cluster_by_jaccard(documents(spark, corpus), *SETTINGS[name])
        assert_same_rows(
            result_df.collect(), brute_force_jaccard_clusters(corpus, *SETTINGS[name])
        )

    # Small stripes force bucket splits, and small sketches produce false-positive candidate pairs.
    monkeypatch.setattr(jaccard_join, "_STRIPE_ROWS", 16)
    monkeypatch.setattr(parity_sketches, "_COMPARED_PARTS", 2)
    corpus = make_near_duplicate_texts()
    side_by_side(check)


def test_handles_threshold_ties_duplicate_rows_and_null_ids(spark):
    four_words = "a b c d"
    five_words = "a b c d e"
    other_text = "v w x y z"
    rows = [
        (1, four_words),
        (2, five_words),
        (2, five_words),
        (None, five_words),
        (3, "a b c"),
        (4, other_text + " u"),
    ]
    rows += [(9, other_text), (9, "k l m n o"), (7, ""), (8, "")]
    result_df = cluster_by_jaccard(
        create_literal_dataframe(spark, rows, "n int, body string"), 1, 0.8, "n", "body"
    )
    expected = [(1, 4, 1), (2, 5, 1), (2, 5, 1), (None, 5, None), (3, 3, 3), (4, 6, 4)]
    assert_same_rows(
        result_df.collect(), expected + [(9, 5, 4), (9, 5, 4), (7, 0, 7), (8, 0, 8)]
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.integers(1, 900), st.integers(0, 100), st.integers(0, 100), st.integers(0, 2**32)
)
def test_similar_sets_share_a_band_and_enough_keys(shared, only_a, only_b, seed):
    sketcher = ParitySketcher(5, 0.8)
    max_difference = shared // 4
    only_a = min(only_a, max_difference)
    only_b = min(only_b, max_difference - only_a)
    tokens = np.random.default_rng(seed).integers(
        0, 2**64, shared + only_a + only_b, np.uint64
    )
    a = np.sort(tokens[: only_a + shared])
    b = np.sort(tokens[only_a:])

    band = min(set(sketcher.bands(len(a))) & set(sketcher.bands(len(b))))
    key_mismatches = sketcher.keys(a, band) != sketcher.keys(b, band)
    assert (
        key_mismatches.sum()
        <= only_a + only_b
        <= sketcher.allowance(min(len(a), len(b)), band)
    )
    assert sketcher.allowance(max(len(a), len(b)), band) < len(key_mismatches)
    hamming = np.bitwise_count(
        sketcher.sketch(a, band) ^ sketcher.sketch(b, band)
    ).sum()
    assert hamming <= only_a + only_b


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(7).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, n) for n in range(100, 400)),
        (1000, 1001),
        (1001, 1000),
    ]
    result_df = connected_components(
        create_literal_dataframe(spark, edges, "a bigint, b bigint")
    )
    assert dict(result_df.collect()) == find_connected_components(
        {n for edge in edges for n in edge}, edges
    )


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=40))
def test_spanning_forest_preserves_components_with_fewest_edges(edges):
    src, dst = np.array(edges, int).reshape(-1, 2).T
    roots = find_connected_components(range(20), edges)
    forest_mask = spanning_forest(src, dst, 20)
    assert local_components(src[forest_mask], dst[forest_mask], 20).tolist() == list(
        roots.values()
    )
    assert forest_mask.sum() == 20 - len(set(roots.values()))
