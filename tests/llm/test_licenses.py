"""Test licence scanning against a naive word-by-word search. All notices are synthetic."""

import random
import re

import pytest

from featuresweep.llm.license_expressions import evaluate_expression, to_postfix
from featuresweep.llm.licenses import NOTICE_PHRASES, scan_licenses
from tests.llm.corpora import collect_column, documents, make_sample_texts


def plain_scan(text: str | None) -> tuple[int, list[tuple]]:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    ngrams = [
        (pos, " ".join(words[pos:stop]))
        for pos in range(len(words))
        for stop in (pos + 2, pos + 3)
    ]
    ngrams += [(pos, " ".join(words[pos : pos + 4])) for pos in range(len(words))]
    return len(words), sorted(
        {
            (pos, ngram, NOTICE_PHRASES[ngram])
            for pos, ngram in ngrams
            if ngram in NOTICE_PHRASES
        }
    )


def test_finds_all_notice_occurrences(spark):
    rng = random.Random(2)
    words = "MIT mit License licenses Apache lesser general public license émit cc by nc".split()
    separators = [" ", " ", "\n * ", "_", "", "\xa0", "-"]
    corpus = make_sample_texts()
    corpus += [
        "".join(rng.choice(words) + rng.choice(separators) for _ in range(400))
        for _ in range(40)
    ]
    scans = collect_column(documents(spark, corpus), scan_licenses("text"))
    actual = [(scan.n_words, sorted(map(tuple, scan.notices))) for scan in scans]
    assert actual == list(map(plain_scan, corpus))
    assert tuple(scans[0]) == tuple(scans[1]) == (0, [], [], [], 0.0)
    assert collect_column(documents(spark, []), scan_licenses("text")) == []


def test_spdx_tags_and_notices_determine_restriction(spark):
    expected = {
        "/* SPDX-License-Identifier: (MIT OR GPL-3.0+) */\nAND AGPL-3.0": (
            ["gpl", "mit"],
            0.1,
        ),
        "é spdx-license-identifier: ISC SPDX-License-Identifier: MPL-2.0": (
            ["isc", "mpl"],
            0.4,
        ),
        "SPDX-License-Identifier:": (["unknown"], 0.9),
        "the GNU Lesser General\n# Public License": (["gpl", "lgpl"], 0.4),
        "MIT License. All rights reserved.": (["mit", "proprietary"], 1.0),
    }
    scans = collect_column(documents(spark, expected), scan_licenses("text"))
    assert [(scan.labels, scan.restriction) for scan in scans] == list(
        expected.values()
    )
    assert list(map(tuple, scans[1].tags)) == [(1, "ISC", 0.1), (5, "MPL-2.0", 0.4)]


@pytest.mark.parametrize(
    "expression, postfix",
    [
        ("a OR b AND c WITH d", "a b c d with and or"),
        ("(a or b) and c", "a b or c and"),
        ("a AND b AND c -->", "a b and c and"),
        ("a is the licence", "a"),
        ("(" * 5000 + "a" + ")" * 5000, "a"),
    ],
    ids=["precedence", "brackets", "left to right", "prose after it", "deep"],
)
def test_to_postfix_respects_operator_precedence(expression, postfix):
    assert to_postfix(expression) == postfix.split()


@pytest.mark.parametrize(
    "expression, restriction",
    [
        ("MIT OR GPL-2.0 AND AGPL-3.0", 0.1),
        ("(MIT OR GPL-2.0) AND AGPL-3.0", 0.7),
        ("GPL-2.0-only WITH Classpath-exception-2.0", 0.4),
        ("GPL-2.0-only WITH Other-exception", 0.6),
        ("CC-BY-NC-SA-4.0 OR CC0-1.0", 0.0),
    ],
)
def test_expressions_evaluate_to_expected_restriction(expression, restriction):
    assert evaluate_expression(expression).restriction == restriction


@pytest.mark.parametrize(
    "expression", ["", "MIT OR", "(MIT", "AND MIT", "()", "MIT WITH )"]
)
def test_malformed_expressions_are_unknown(expression):
    assert evaluate_expression(expression).labels == {"unknown"}
