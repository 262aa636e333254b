"""Every stage of the corpus pipeline, on planted cases."""

import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from featuresweep.llm.tables import SCHEMAS
from featuresweep.sources.tables import create_literal_dataframe
from featuresweep.sources.workspace import materialize
from tests.llm.corpora import SYLLABLES, junk, prose, with_conflicting_columns


def write_corpus(spark, folder, **tables) -> str:
    for name, rows in tables.items():
        create_literal_dataframe(spark, rows, SCHEMAS[name]).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


def planted_cases(spark, folder):
    rng = random.Random(11)
    languages = list(SYLLABLES) * 40
    clean = [(n, prose(rng, 150, lang), lang) for n, lang in enumerate(languages)]
    clean += [(120, prose(rng, 200_000), "en"), (121, prose(rng, 90), None)]
    low_quality = [(n, junk(rng, 100), "en") for n in range(200, 260)]
    duplicates = [
        (300, *clean[0][1:]),
        (301, clean[1][1] + " er", "de"),
        clean[2],
        clean[2],
    ]
    empty = [(400, None, "en"), (401, "", None)]
    rows = [
        (*row, None, None)
        for row in clean + low_quality + duplicates + empty + [(None, *clean[3][1:])]
    ]
    labels = [(n, int(n < 200), None) for n in [*range(80), *range(200, 245)]] + [
        (401, 1, None)
    ]
    folder = write_corpus(spark, folder, labels=labels)

    docs_df = with_conflicting_columns(
        create_literal_dataframe(spark, rows, SCHEMAS["documents"])
    )
    columns, ids_by_stage = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, folder))
        ids_by_stage.append([row.doc_id for row in docs_df.select("doc_id").collect()])

    original_ids = {*range(122), None}
    assert (
        set(ids_by_stage[0]) - {400, 401}
        == set(ids_by_stage[1])
        == original_ids | {300, 301}
    )
    assert set(ids_by_stage[2]) == set(ids_by_stage[3]) == original_ids and len(
        ids_by_stage[2]
    ) == len(original_ids)


def empty_tables(spark, folder):
    packed_df = corpus_pipeline.run(
        spark, write_corpus(spark, folder, documents=[], labels=[])
    )
    assert "sequence_id" in packed_df.columns and packed_df.collect() == []


def command_line(spark, folder):
    rng = random.Random(13)
    rows = [
        (n, prose(rng, 300, lang), lang, None, None)
        for n, lang in enumerate([*SYLLABLES] * 4)
    ]
    corpus_pipeline.main(
        [write_corpus(spark, folder, documents=rows, labels=[]), f"{folder}/out"]
    )
    sequences = pq.read_table(f"{folder}/out").sort_by("sequence_id").to_pylist()
    assert {row["n_tokens"] for row in sequences[:-1]} == {2048}
    assert {n for row in sequences for n in row["doc_ids"]} == set(range(12))


CASES = {
    "planted cases": planted_cases,
    "empty tables": empty_tables,
    "command line": command_line,
}


@pytest.mark.parametrize("name", CASES)
def test_pipeline_retains_only_expected_documents(
    spark, tmp_path, monkeypatch, side_by_side, name
):
    monkeypatch.setattr(corpus_pipeline, "start_session", lambda name: spark)
    side_by_side(lambda name: CASES[name](spark, tmp_path / name))
