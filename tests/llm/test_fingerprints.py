"""Test fingerprint similarity estimates against the exact generalised Jaccard similarity."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from featuresweep.llm import fingerprints
from featuresweep.llm.fingerprints import fingerprint_texts, estimate_similarity
from featuresweep.sources.tables import create_literal_dataframe
from tests.llm.corpora import documents, prose, make_sample_texts


def test_collision_rate_approximates_generalised_jaccard_similarity(spark):
    rng = random.Random(4)
    base = prose(rng, 300) + " x" * 100
    corpus = [
        base,
        base,
        base + " " + base,
        "x " * 100,
        "x " * 700,
        base[:900],
        prose(rng, 300),
    ]
    result_df = fingerprint_texts(documents(spark, corpus), n_samples=4000).cache()
    base_fingerprint = lit(result_df.where("doc_id = 0").first().fingerprint)
    for doc_id, estimate in result_df.select(
        "doc_id", estimate_similarity(base_fingerprint, result_df.fingerprint)
    ).collect():
        a = Counter(base.split())
        b = Counter(corpus[doc_id].split())
        assert estimate == pytest.approx((a & b).total() / (a | b).total(), abs=0.025)
    result_df.unpersist()


def test_handles_edge_case_texts_with_and_without_term_pruning(spark, monkeypatch):
    docs_df = documents(spark, make_sample_texts())
    signatures = dict(fingerprint_texts(docs_df).collect())
    assert all(
        re.fullmatch("[0-9a-f]{256}", signatures[n])
        for n in range(len(make_sample_texts()))
    )
    assert (
        signatures[0] == signatures[1] == signatures[2] == signatures[3]
        and signatures[5] == signatures[6]
    )
    assert len(set(signatures.values())) == len(signatures) - 4

    monkeypatch.setattr(fingerprints, "_HOPELESS", 10**12)
    assert dict(fingerprint_texts(docs_df).collect()) == signatures


def test_handles_duplicate_keys_null_keys_and_empty_input(spark):
    rows = [(1, "a b"), (1, "a b"), (None, "b a"), (2, "a"), (2, "b")]
    df = create_literal_dataframe(spark, rows, "term int, weight string")
    result_df = fingerprint_texts(df, ["term"], "weight")
    assert (
        result_df.count() == 3
        and result_df.select("fingerprint").distinct().count() == 1
    )
    assert fingerprint_texts(documents(spark, [])).collect() == []


def test_physical_plan_has_no_python_udfs(spark):
    plan = (
        fingerprint_texts(documents(spark, ["a"]))._jdf.queryExecution().executedPlan()
    )
    assert not re.search("Python|Arrow|Pandas", plan.toString())
