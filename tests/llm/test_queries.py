"""Test the corpus jobs on the sample tables against SQL, reference libraries and held-out labels."""

import base64
import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken

from featuresweep import cli
from featuresweep.llm import queries, queries_sql
from featuresweep.llm.byte_bpe import SPLIT_PATTERN
from featuresweep.llm.tables import SCHEMAS
from featuresweep.llm.vocabularies import read_vocabulary, vocabulary_path
from tests.compare import assert_same_rows, assert_same_table
from tests.llm.test_licenses import plain_scan
from tests.llm.test_token_counts import load_reference_encoder


def read_column_by_doc_id(folder: str, table: str, column: str) -> dict:
    columns = pq.read_table(f"{folder}/{table}.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns[column]))


def matches_sql(name, result, folder):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.register(table, pq.read_table(f"{folder}/{table}.parquet"))
        expected = connection.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    assert_same_table(result.toArrow(), expected)


def counts_as_the_library(name, result, folder):
    encode = load_reference_encoder(queries.COUNTING_TOKENIZER)
    expected = [
        (doc_id, len(text.encode()), len(encode(text)), len(encode(text)) > 1024)
        for doc_id, text in read_column_by_doc_id(folder, "documents", "text").items()
    ]
    assert_same_rows(result.collect(), expected)


def digests_as_tiktoken(name, result, folder):
    lines = map(
        bytes.split,
        read_vocabulary(vocabulary_path(queries.ENCODING_RANKS)).splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoder = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    expected = []
    for doc_id, text in read_column_by_doc_id(folder, "documents", "text").items():
        token_ids = encoder.encode_ordinary(text)
        digests = [
            sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, token_ids)), text)
        ]
        expected.append((doc_id, len(token_ids), *digests))
    assert_same_rows(result.collect(), expected)


def finds_the_base_phrases(name, result, folder):
    expected = []
    for doc_id, text in read_column_by_doc_id(folder, "documents", "text").items():
        n_words, notices = plain_scan(text)
        matches = {
            pos: label
            for pos, phrase, label in notices
            if phrase in queries.BASE_PHRASES
        }
        span = min(matches, default=None), max(matches, default=None)
        expected.append(
            (
                doc_id,
                n_words,
                len(matches),
                *span,
                ",".join(sorted({*matches.values()})),
            )
        )
    assert_same_rows(result.drop("labels", "score").collect(), expected)


def predicts_held_out_rows(name, result, folder):
    table, target, prediction_col, modulus, remainder = {
        "quality_scores": ("labels", "quality", "predicted", 5, 0),
        "language_predictions": ("documents", "lang", "lang_pred", 4, 2),
    }[name]
    rows, target = result.collect(), read_column_by_doc_id(folder, table, target)
    doc_ids = read_column_by_doc_id(folder, "documents", "doc_id")
    held_out = {n: zlib.crc32(b"%d" % n) % modulus == remainder for n in doc_ids}
    assert_same_rows([row[:2] for row in rows], held_out.items())
    is_correct = [
        row[prediction_col] == target[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in target
    ]
    assert np.mean(is_correct) > 0.95


def checksums_its_pieces(name, result, folder):
    encode = load_reference_encoder(queries.PACKING_TOKENIZER)
    chunks = result.collect()
    tokens_by_doc = {
        n: [*encode(text), 1]
        for n, text in read_column_by_doc_id(folder, "documents", "text").items()
    }
    assert sum(chunk.length for chunk in chunks) == sum(
        map(len, tokens_by_doc.values())
    )
    for doc_id, start, length, checksum, *_ in chunks:
        assert checksum == zlib.crc32(
            np.array(tokens_by_doc[doc_id][start : start + length], "<u4")
        )


CHECKS = {
    "shingle_near_duplicates": matches_sql,
    "embedding_near_duplicates": matches_sql,
    "token_counts": counts_as_the_library,
    "bpe_round_trip": digests_as_tiktoken,
    "license_scan": finds_the_base_phrases,
    "quality_scores": predicts_held_out_rows,
    "language_predictions": predicts_held_out_rows,
    "curve_packing": checksums_its_pieces,
}


@pytest.mark.parametrize("name", CHECKS)
def test_job_matches_reference_on_sample_tables(spark, larger_dir, side_by_side, name):
    side_by_side(
        lambda job: CHECKS[job](
            job, getattr(queries, job)(spark, larger_dir), larger_dir
        )
    )


def test_cli_exposes_all_jobs(capsys):
    assert cli.discover_jobs([queries]).keys() == CHECKS.keys()
    with pytest.raises(SystemExit, match="0"):
        cli.main(["token_counts", "--help"], [queries])
    assert "--tokenizer-dir" in capsys.readouterr().out
