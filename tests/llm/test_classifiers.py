"""Test the accuracy of the quality classifier and language identifier on held-out texts."""

import random
from itertools import combinations

import numpy as np
import pytest

from featuresweep.llm import svm
from featuresweep.llm.language import (
    LanguageIdentifier,
    make_codewords,
    nearest_codewords,
)
from featuresweep.llm.quality import MIN_SCORE, QualityClassifier
from featuresweep.llm.sparse import SparseRows
from featuresweep.sources.tables import create_literal_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_column,
    documents,
    junk,
    prose,
    make_sample_texts,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_dual_coordinate_descent_matches_analytical_solution(monkeypatch):
    monkeypatch.setattr(svm, "_TOLERANCE", 1e-9)
    points = SparseRows(np.arange(4), np.zeros(3, int), np.array([0.5, -0.5, 2.0]))
    labels = np.array([[1.0], [-1.0], [1.0]])
    assert svm.dual_coordinate_descent(
        [points], 1, labels, cost=100
    ).ravel() == pytest.approx([2, 0], abs=1e-6)
    # With cost 1, the objective w * w / 2 + 2 * (1 - w / 2) is minimised at w = 1.
    assert svm.dual_coordinate_descent(
        [points], 1, labels, cost=1
    ).ravel() == pytest.approx([1, 0], abs=1e-6)


def test_quality_classifier_trains_on_sharded_sample(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(svm, "SHARD_BYTES", 150_000)
    rng = random.Random(8)
    true_labels = [int(n % 4 > 0) for n in range(700)]
    corpus = [
        (prose if is_good else junk)(rng, rng.randint(20, 200))
        for is_good in true_labels
    ]
    docs_df = documents(spark, corpus + make_sample_texts())
    label_rows = [
        *enumerate(true_labels[:500]),
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (700, 0),
        (-5, 1),
    ]
    labels_df = with_conflicting_columns(
        create_literal_dataframe(spark, label_rows, LABELS_SCHEMA)
    )
    classifier = QualityClassifier.fit(docs_df, labels_df, max_examples=400)
    scores = collect_column(docs_df, classifier.score("text"))

    assert np.mean((np.array(scores[500:700]) >= MIN_SCORE) == true_labels[500:]) > 0.98
    assert all(0 <= score <= 1 for score in scores)
    assert (
        scores[700] == scores[701] and scores[705] == scores[706] and scores[-1] > 0.5
    )

    classifier.save(spark, path := f"{tmp_path}/model")
    assert (
        collect_column(docs_df, QualityClassifier.load(spark, path).score("text"))
        == scores
    )


def test_quality_score_is_neutral_without_training_data(spark):
    classifier = QualityClassifier.fit(
        documents(spark, []), create_literal_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert set(
        collect_column(documents(spark, EDGE_CASE_TEXTS), classifier.score("text"))
    ) == {0.5}
    assert collect_column(documents(spark, [None]), classifier.score("text")) == [0.5]
    assert collect_column(documents(spark, []), classifier.score("text")) == []


def test_identifies_languages_and_flags_mixed_texts(spark, tmp_path):
    rng = random.Random(9)
    train_languages = ["en"] * 400 + ["de"] * 60 + ["ru"] * 20
    examples = [(prose(rng, 80, lang), lang) for lang in train_languages] + [
        (None, "xx"),
        ("text", None),
    ]
    train_df = with_conflicting_columns(
        create_literal_dataframe(spark, examples * 2, "text string, lang string")
    )
    LanguageIdentifier.fit(train_df, examples_per_language=150).save(
        spark, f"{tmp_path}/model"
    )
    prediction_col = LanguageIdentifier.load(spark, f"{tmp_path}/model").identify(
        "text"
    )

    test_languages = list(SYLLABLES) * 30
    predictions = collect_column(
        documents(spark, [prose(rng, 15, lang) for lang in test_languages]),
        prediction_col,
    )
    assert [(row.language, row.ambiguous) for row in predictions] == [
        (lang, False) for lang in test_languages
    ]
    mixed_texts = [
        f"{prose(rng, n, 'de')} {prose(rng, 200 - n, 'ru')}" for n in range(0, 201, 2)
    ]
    is_ambiguous = [
        row.ambiguous
        for row in collect_column(documents(spark, mixed_texts), prediction_col)
    ]
    assert any(is_ambiguous) and not any(is_ambiguous[:10] + is_ambiguous[-10:])

    predictions = collect_column(
        documents(spark, ["12 345 !", *make_sample_texts()]), prediction_col
    )
    assert set(map(tuple, predictions[:5])) == {("und", 0.0, True)}
    assert all(
        row.language in SYLLABLES and 0 <= row.score <= 1 for row in predictions[5:]
    )
    assert predictions[6] == predictions[7] and predictions[-1].language == "en"


@pytest.mark.parametrize("examples, expected", [([], "und"), ([("words", "en")], "en")])
def test_handles_fewer_than_two_languages(spark, examples, expected):
    identifier = LanguageIdentifier.fit(
        create_literal_dataframe(spark, examples, "text string, lang string")
    )
    predictions = collect_column(
        documents(spark, ["text", None]), identifier.identify("text")
    )
    assert [row.language for row in predictions] == [expected, "und"]
    assert collect_column(documents(spark, []), identifier.identify("text")) == []


@pytest.mark.parametrize("n_languages", [2, 4, 5, 6, 17, 100])
def test_codewords_have_large_hamming_distance(n_languages):
    codewords = make_codewords(n_languages)
    assert min((a != b).mean() for a, b in combinations(codewords, 2)) > 0.5
    assert (abs(codewords.sum(axis=0)) < n_languages).all()


def test_decoding_corrects_bit_errors_and_detects_ties():
    codewords = make_codewords(6)
    corrupted = codewords[4] * np.where(np.arange(15) < 3, -1, 1)
    margins = np.array([corrupted, (codewords[2] + codewords[5]) / 2])
    nearest, runner_up_gap = nearest_codewords(
        margins, codewords, np.full(codewords.shape, 1 / 15)
    )
    assert (
        nearest.tolist() == [4, 2] and runner_up_gap[0] > 0.2 and runner_up_gap[1] == 0
    )
