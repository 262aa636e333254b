"""Detect license notices and SPDX tags to determine which texts can be used for training.

A single Aho-Corasick automaton matches all notice phrases and the SPDX tag, so each text is scanned
once regardless of the number of phrases. Text is normalized first: A-Z are lowercased, and every
non-alphanumeric ASCII character is a word separator. Line breaks, comment markers and punctuation
inside a notice therefore do not prevent a match.
"""

import re
from collections.abc import Mapping

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.pandas.types import from_arrow_type

from featuresweep.llm.license_expressions import RESTRICTION_SCORES, evaluate_expression
from featuresweep.llm.texts import as_objects, apply_text_udf

# Common license names and opening phrases, mapped to their license family.
NOTICE_PHRASES = {
    "mit license": "mit",
    "mit licence": "mit",
    "permission is hereby granted free of charge": "mit",
    "apache license": "apache",
    "apache licence": "apache",
    "general public license": "gpl",
    "general public licence": "gpl",
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "cc0 1 0": "public-domain",
    "released into the public domain": "public-domain",
    "all rights reserved": "proprietary",
}

_SPDX_TAG = "spdx license identifier"
_REST_OF_LINE = re.compile(rb"[ \t:]*([^\r\n]*)")
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20
    for byte in bytes(range(256)).lower()
)
_NOTICE_TYPE = pa.struct(
    {"word": pa.int64(), "phrase": pa.string(), "label": pa.string()}
)
_TAG_TYPE = pa.struct(
    {"word": pa.int64(), "expression": pa.string(), "restriction": pa.float64()}
)
_SCAN_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "notices": pa.list_(_NOTICE_TYPE),
        "tags": pa.list_(_TAG_TYPE),
        "labels": pa.list_(pa.string()),
        "restriction": pa.float64(),
    }
)


def scan_licenses(
    text: Column | str, notice_phrases: Mapping[str, str] = NOTICE_PHRASES
) -> Column:
    """Return a struct column describing the licenses detected in each text.

    ``notices`` and ``tags`` list all matches, including overlapping ones, with the zero-based index
    of their first ``word``. ``labels`` holds their distinct license families, sorted.
    ``restriction`` is the highest score among them, from 0 to 1; it excludes phrases nested in a
    longer match and scores custom labels as ``unknown``.

    Null and empty texts have no words, no matches and restriction 0. Texts are not truncated,
    duplicate rows are preserved and other columns are ignored. Empty input returns an empty result.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        automaton = _build_automaton(notice_phrases)
        return pa.array(
            [_scan(raw, automaton) for raw in as_objects(texts.cast("binary"))],
            _SCAN_RESULT_TYPE,
        )

    return apply_text_udf(
        scan_batch, from_arrow_type(_SCAN_RESULT_TYPE).simpleString(), text
    )


def _build_automaton(notice_phrases: Mapping[str, str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase, label in (*notice_phrases.items(), (_SPDX_TAG, None)):
        words = phrase.encode().translate(_BYTE_NORMALIZATION_TABLE).split()
        automaton.add_word(_pad_with_spaces(words), (len(words), phrase, label))
    automaton.make_automaton()
    return automaton


def _pad_with_spaces(words: list[bytes]) -> str:
    """Join words with single spaces and pad both ends, so that phrases match only whole words."""
    return f" {b' '.join(words).decode('latin-1')} "


def _scan(raw: bytes, automaton: ahocorasick.Automaton) -> tuple:
    normalized = raw.translate(_BYTE_NORMALIZATION_TABLE)
    words = normalized.split()
    padded = _pad_with_spaces(words)
    matches = []
    char_offset = 0
    word_offset = 0
    for match_end, (length, phrase, label) in automaton.iter(padded):
        char_offset, word_offset = match_end, word_offset + padded.count(
            " ", char_offset, match_end
        )
        matches.append((word_offset - length, word_offset, phrase, label))

    notices = []
    labels = set()
    max_restriction = 0.0
    max_end = 0
    for start, end, phrase, label in sorted(
        matches, key=lambda match: (match[0], -match[1])
    ):
        if label:
            notices.append((start, phrase, label))
            labels.add(label)
            if end > max_end:
                max_restriction = max(
                    max_restriction,
                    RESTRICTION_SCORES.get(label, RESTRICTION_SCORES["unknown"]),
                )
                max_end = end

    tags = []
    tag_spans = [(start, end) for start, end, _, label in matches if not label]
    for (start, _), expression in zip(
        tag_spans, _extract_spdx_expressions(raw, normalized, tag_spans)
    ):
        terms = evaluate_expression(expression)
        tags.append((start, expression, terms.restriction))
        labels |= terms.labels
        max_restriction = max(max_restriction, terms.restriction)
    return len(words), notices, tags, sorted(labels), max_restriction


def _extract_spdx_expressions(
    raw: bytes, normalized: bytes, tag_spans: list[tuple[int, int]]
) -> list[str]:
    """Extract the original text after each SPDX tag, up to the end of the line or the next tag."""
    if not tag_spans:
        return []
    in_word = np.frombuffer(normalized, np.uint8) != 0x20
    word_starts, word_ends = (
        np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2).T
    )
    limits = [*(word_starts[start] for start, _ in tag_spans[1:]), len(raw)]
    return [
        _REST_OF_LINE.match(raw, word_ends[end - 1], limit)[1].decode().strip()
        for (_, end), limit in zip(tag_spans, limits)
    ]
