"""Text quality classifier using an SVM on naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented by its set of word n-grams and word *shape* n-grams. Shapes encode only
case, digits, punctuation and whether a word repeats the previous one, so they generalise to unseen
words and languages. Each binary feature is scaled by its log-count ratio between good and bad
texts, and a linear hinge-loss model is fitted on the result.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from featuresweep.llm.sparse import SparseRows, Tokens, segment_sums
from featuresweep.llm.svm import TrainingExamples, fit_svms, compute_margins
from featuresweep.llm.tables import read_model, write_model
from featuresweep.llm.texts import (
    batch_by_bytes,
    hash_values,
    splitmix64,
    split_words,
    get_text_buffers,
    apply_text_udf,
    sanitize_text,
)
from featuresweep.operators.joins import broadcast_if_small

MAX_EXAMPLES = 50_000
# Dropping a good text costs more than keeping a borderline one, so the threshold is below 0.5.
MIN_SCORE = 0.3

_FEATURE_BITS = 20
_SVM_COST = 1.0
# Maps a margin of 1, where a positive example's hinge loss reaches zero, to a score of 0.95.
_SIGMOID_SLOPE = 3.0
_SHAPE_OF_BYTE = np.arange(256)
_SHAPE_OF_BYTE[ord("0") : ord("9") + 1] = ord("0")
_SHAPE_OF_BYTE[ord("A") : ord("Z") + 1] = ord("A")
_SHAPE_OF_BYTE[ord("a") : ord("z") + 1] = _SHAPE_OF_BYTE[0x80:] = ord("a")


@dataclass(frozen=True)
class QualityClassifier:
    """NBSVM classifier holding per-feature log-count ``ratios`` and linear ``model`` weights."""

    ratios: Broadcast
    model: Broadcast

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "quality",
    ) -> Self:
        """Train on up to ``max_examples`` texts labelled 1 (good) or 0 (bad) in ``labels``.

        Examples are sampled by id hash. Null ids and other label values are ignored, duplicates
        count once, and a text with both labels is used in both classes. With no training examples,
        every score is 0.5.
        """
        sc = documents.sparkSession.sparkContext
        labels_df = labels.select(id_column, label_column).toDF("id", "label").dropna()
        labels_df = labels_df.filter(
            labels_df.label.cast("double").isin(0, 1)
        ).distinct()
        # Downsample first so the sort before the limit stays small for any number of labels.
        sample_key = pmod(xxhash64("id"), lit(max(1, labels_df.count())))
        sample = (
            labels_df.filter(sample_key < max_examples)
            .orderBy(sample_key, "id", "label")
            .limit(max_examples)
        )
        texts = documents.select(id_column, sanitize_text(documents[text_column])).toDF(
            "id", "text"
        )
        labelled = texts.join(broadcast_if_small(sample, max_examples), "id")
        examples = TrainingExamples.store(
            labelled.selectExpr("text", "int(label) AS label")
        )

        ratios = sc.broadcast(_log_count_ratios(examples))
        signs = np.array([[-1.0], [1.0]])
        model = fit_svms(
            examples,
            partial(_compute_scaled_features, ratios),
            1 << _FEATURE_BITS,
            signs,
            _SVM_COST,
        )
        return cls(ratios, sc.broadcast(model))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved classifier."""
        _, arrays = read_model(spark, path)
        return cls(*map(spark.sparkContext.broadcast, arrays))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier to a new table so later corpora can be scored consistently."""
        write_model(spark, path, ["bad", "good"], [self.ratios.value, self.model.value])

    def score(self, text: Column | str) -> Column:
        """Return a quality score from 0 to 1, where higher means the text is more likely good.

        Null and empty texts are scored from the intercept alone, and duplicates get equal scores.
        Texts are not truncated, no other column is read, and empty input gives empty output.
        """
        return apply_text_udf(
            partial(_score_texts, self.ratios, self.model), "double", text
        )


def ngram_counts(texts: pa.Array) -> SparseRows:
    """Count the hashed word n-grams (n = 1, 2) and shape n-grams (n = 1, 2, 3) in each text."""
    encoded_words, rows = split_words(texts)
    words = Tokens(hash_values(encoded_words), rows)
    is_repeat = np.zeros(len(rows), bool)
    is_repeat[1:] = (words.hashes[1:] == words.hashes[:-1]) & (rows[1:] == rows[:-1])
    shape_hashes = _shape_hashes(encoded_words.dictionary)[
        encoded_words.indices.to_numpy()
    ]
    shapes = Tokens(splitmix64(shape_hashes + is_repeat), rows)
    token_groups = [words, words.ngrams(2), shapes, shapes.ngrams(2), shapes.ngrams(3)]
    return SparseRows.count(token_groups, len(texts), _FEATURE_BITS)


def _shape_hashes(words: pa.Array) -> np.ndarray:
    """Hash each word's character-class transitions, so "Hello," and "Café," hash the same."""
    offsets, data = get_text_buffers(words)
    classes = _SHAPE_OF_BYTE[data]
    prev_classes = np.roll(classes, 1)
    prev_classes[offsets[:-1]] = 256
    transitions = np.flatnonzero(classes != prev_classes)
    return segment_sums(
        splitmix64(prev_classes[transitions] << 8 | classes[transitions]),
        transitions.searchsorted(offsets),
    )


def _compute_scaled_features(ratios: Broadcast, texts: pa.Array) -> SparseRows:
    counts = ngram_counts(texts)
    return counts.unit_rows(ratios.value[counts.features])


def _score_texts(ratios: Broadcast, model: Broadcast, texts: pa.Array) -> pa.Array:
    margins = compute_margins(_compute_scaled_features(ratios, texts), model.value)[
        :, 0
    ]
    return pa.array((1 + np.tanh(_SIGMOID_SLOPE / 2 * margins)) / 2)


def _log_count_ratios(examples: TrainingExamples) -> np.ndarray:
    """Compute log-count ratios from per-class document frequencies, pre-aggregated by partition."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << _FEATURE_BITS), np.int64)
        for batch in batches:
            for label, class_counts in enumerate(counts):
                for texts in batch_by_bytes(
                    batch["text"].filter(batch["label"].to_numpy() == label)
                ):
                    np.add.at(class_counts, ngram_counts(texts).features, 1)
        feature_ids = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            [feature_ids, *counts[:, feature_ids]], ["feature", "bad", "good"]
        )

    partial_counts = examples.rows.mapInArrow(
        count_partition, "feature long, bad long, good long"
    )
    feature_ids, *totals = (
        partial_counts.groupBy("feature").sum("bad", "good").toArrow().columns
    )
    counts = np.zeros((2, 1 << _FEATURE_BITS))
    counts[:, feature_ids.to_numpy()] = [total.to_numpy() for total in totals]
    # Smooth in proportion to class size so that unseen features get a ratio of 1.
    class_sizes = counts.sum(axis=1, keepdims=True) + 1
    bad_freq, good_freq = counts / class_sizes + 1 / class_sizes.min()
    return np.log(good_freq / bad_freq).astype(np.float32)
