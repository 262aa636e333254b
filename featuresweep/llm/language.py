"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword of -1s and 1s, and one binary SVM per bit is trained on
character n-grams. Predictions are decoded to the nearest codeword, which tolerates a few bit
errors. Decoding is loss-weighted (Escalera, Pujol and Radeva, 2010): for each language, a bit is
weighted by its accuracy on that language's training examples.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    lit,
    pmod,
    posexplode_outer,
    xxhash64,
)

from featuresweep.learners.numeric import to_list_array
from featuresweep.llm.sparse import SparseRows, Tokens
from featuresweep.llm.svm import TrainingExamples, fit_svms, compute_margins
from featuresweep.llm.tables import read_model, write_model
from featuresweep.llm.texts import as_objects, apply_text_udf, sanitize_text

UNDETERMINED = "und"
EXAMPLES_PER_LANGUAGE = 3_000
MAX_LANGUAGES = 256
# A prediction is ambiguous if the ratio of the second-best loss to the best loss is below this.
MIN_CONFIDENCE_RATIO = 1.1

_FEATURE_BITS = 18
_SVM_COST = 4.0
_LETTER = regex.compile(r"\p{L}")
# Odd multipliers that hash the first, second and third character of a trigram.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """ECOC language classifier. ``codewords`` and ``bit_weights`` have one row per language."""

    languages: list[str]
    codewords: np.ndarray
    bit_weights: np.ndarray
    model: Broadcast

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        examples_per_language: int = EXAMPLES_PER_LANGUAGE,
        text_column: str = "text",
        language_column: str = "lang",
    ) -> Self:
        """Train on rows that have a language label and a text containing at least one letter.

        To balance the classes, larger languages are downsampled by text hash to about
        ``examples_per_language``. Examples are deduplicated. If there are no examples, every text
        is classified as undetermined.
        """
        labelled = documents.select(
            sanitize_text(documents[text_column]).alias("text"),
            documents[language_column].cast("string").alias("language"),
        ).filter(col("language").isNotNull() & col("text").rlike(_LETTER.pattern))
        class_counts = dict(
            sorted(labelled.groupBy("language").count().take(MAX_LANGUAGES + 1))
        )
        if len(class_counts) > MAX_LANGUAGES:
            raise ValueError(f"There are more than {MAX_LANGUAGES} languages.")
        class_counts = class_counts or {UNDETERMINED: 1}
        label = array_position(lit(list(class_counts)), labelled.language) - 1
        class_count = get(lit(list(class_counts.values())), label.cast("int"))
        hash_bucket = pmod(xxhash64("language", "text"), class_count)
        sampled = labelled.filter(hash_bucket < examples_per_language)
        examples = TrainingExamples.store(sampled.withColumn("label", label))

        codewords = make_codewords(len(class_counts))
        svm_weights = fit_svms(
            examples, trigram_rows, 1 << _FEATURE_BITS, codewords, _SVM_COST
        )
        model = documents.sparkSession.sparkContext.broadcast(svm_weights)
        return cls(
            list(class_counts),
            codewords,
            _compute_bit_weights(examples, codewords, model),
            model,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model from ``path``."""
        languages, (codewords, bit_weights, svm_weights) = read_model(spark, path)
        return cls(
            languages, codewords, bit_weights, spark.sparkContext.broadcast(svm_weights)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new table, for reuse on corpora without language labels."""
        arrays = [self.codewords, self.bit_weights, self.model.value]
        write_model(spark, path, self.languages, arrays)

    def identify(self, text: Column | str) -> Column:
        """Return a struct column with each text's ``language``, ``score`` and ``ambiguous`` flag.

        The score ranges from 0 towards 1. A tie between two codewords scores 0 and resolves to the
        first language alphabetically. Texts that are null, empty or have no letters are ``und``,
        with score 0, and are flagged as ambiguous. The result depends only on the full, untruncated
        text, so duplicate texts get identical results. Empty input returns an empty result.
        """
        languages = pa.array(self.languages)
        model = self.model
        codewords = self.codewords
        bit_weights = self.bit_weights

        def decode(texts: pa.Array) -> pa.StructArray:
            margins = compute_margins(trigram_rows(texts), model.value)
            best_indices, score = nearest_codewords(margins, codewords, bit_weights)
            has_letter = np.array(
                [bool(_LETTER.search(text)) for text in as_objects(texts)]
            )
            language = pc.if_else(
                has_letter, languages.take(best_indices), UNDETERMINED
            )
            score[pc.equal(language, UNDETERMINED).to_numpy(zero_copy_only=False)] = 0
            columns = [
                language,
                pa.array(score),
                pa.array(score < 1 - 1 / MIN_CONFIDENCE_RATIO),
            ]
            return pa.StructArray.from_arrays(
                columns, ["language", "score", "ambiguous"]
            )

        return_type = "struct<language: string, score: double, ambiguous: boolean>"
        return apply_text_udf(decode, return_type, text)


def make_codewords(n_languages: int) -> np.ndarray:
    """Build a code matrix with one well-separated row per language and one binary split per bit.

    Up to five languages use an exhaustive code. Larger sets use rows of a Hadamard matrix, any two
    of which differ in half of their bits.
    """
    if n_languages == 1:
        return np.ones((1, 1))
    if n_languages <= 5:
        row_masks = (1 << np.arange(n_languages)) >> 1
        n_bits = 1 << (n_languages - 1)
    else:
        n_bits = 1 << max(4, math.ceil(math.log2(n_languages)))
        row_masks = np.array(sorted(range(n_bits), key=int.bit_count)[:n_languages])
    return 1.0 - 2 * (np.bitwise_count(row_masks[:, None] & np.arange(1, n_bits)) & 1)


def nearest_codewords(
    margins: np.ndarray, codewords: np.ndarray, bit_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's nearest codeword index by weighted exponential loss, and its confidence.

    The confidence score is ``1 - best_loss / second_best_loss``.
    """
    losses = [
        (np.exp(-margins * codeword) * weights).sum(axis=1)
        for codeword, weights in zip(codewords, bit_weights)
    ]
    best_loss, second_best_loss = np.sort(
        [*losses, np.full(len(margins), np.inf)], axis=0
    )[:2]
    return np.argmin(losses, axis=0), 1 - best_loss / second_best_loss


def trigram_rows(texts: pa.Array) -> SparseRows:
    """Return sqrt-scaled relative frequencies of hashed character trigrams per lowercased text."""
    padded = [f" {text} " for text in as_objects(pc.utf8_lower(texts))]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    row_ids = np.arange(len(texts)).repeat(list(map(len, padded)))
    hashes = code_points[:-2] * _HASH_MULTIPLIERS[0]
    hashes += code_points[1:-1] * _HASH_MULTIPLIERS[1]
    hashes += code_points[2:] * _HASH_MULTIPLIERS[2]
    same_row = row_ids[:-2] == row_ids[2:]
    counts = SparseRows.count(
        [Tokens(hashes[same_row], row_ids[2:][same_row])], len(texts), _FEATURE_BITS
    )
    return counts.unit_rows(np.sqrt(counts.values))


def _compute_bit_weights(
    examples: TrainingExamples, codewords: np.ndarray, model: Broadcast
) -> np.ndarray:
    """Compute each bit's training accuracy per language, normalized so that each row sums to 1."""

    def predict_bits(texts: pa.Array) -> pa.ListArray:
        return to_list_array(np.sign(compute_margins(trigram_rows(texts), model.value)))

    bits = apply_text_udf(predict_bits, "array<double>", "text")
    predictions = examples.rows.select(
        "label", posexplode_outer(bits).alias("bit", "sign")
    )
    correct_counts = np.ones(codewords.shape)
    for label, bit, sign, count in (
        predictions.groupBy("label", "bit", "sign").count().collect()
    ):
        correct_counts[label, bit] += count * (sign == codewords[label, bit])
    return correct_counts / correct_counts.sum(axis=1, keepdims=True)
