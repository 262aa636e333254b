"""Test sequence packing with exact round trips, and its Hilbert curve document ordering."""

import random
from itertools import groupby, pairwise, product

import numpy as np
import pytest

from featuresweep.llm.hilbert import hilbert_keys
from featuresweep.llm.packing import assemble_sequences, pack_documents
from featuresweep.llm.vocabularies import Tokenizer, vocabulary_path
from featuresweep.sources.tables import create_literal_dataframe
from tests.llm.corpora import SYLLABLES, documents, prose, make_sample_texts
from tests.llm.test_token_counts import load_reference_encoder

TOKENIZER_FILE = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer.from_file(spark, vocabulary_path(TOKENIZER_FILE))


def unpack_token_ids(rows) -> list[int]:
    return np.frombuffer(b"".join(row.ids for row in rows), "<u4").tolist()


def test_packs_each_token_once_and_fills_sequences(spark, tokenizer, as_if_large):
    corpus = make_sample_texts()
    encode = load_reference_encoder(TOKENIZER_FILE)
    packed_df = pack_documents(
        documents(spark, corpus), tokenizer, end_id=1, capacity=500
    )
    chunks = sorted(
        packed_df.collect(), key=lambda chunk: (chunk.sequence_id, chunk.offset)
    )

    position, tokens_by_doc = 0, {}
    for chunk in chunks:
        token_ids = tokens_by_doc.setdefault(chunk.doc_id, [])
        assert (chunk.sequence_id, chunk.offset) == divmod(position, 500)
        assert chunk.start == len(token_ids) and 0 < chunk.length <= 500 - chunk.offset
        token_ids += unpack_token_ids([chunk])
        position += chunk.length
    assert tokens_by_doc == {
        n: [*encode(text or ""), 1] for n, text in enumerate(corpus)
    }
    assert all(chunk.doc_tokens == len(tokens_by_doc[chunk.doc_id]) for chunk in chunks)

    sequences = sorted(assemble_sequences(packed_df, pad_id=7, capacity=500).collect())
    assert unpack_token_ids(sequences) == unpack_token_ids(chunks) + [7] * (
        -position % 500
    )


def test_handles_ties_null_ids_and_duplicate_rows(spark, tokenizer):
    df = create_literal_dataframe(
        spark, [(5, "a"), (None, "a"), (5, "a"), (-2, "a")], "n int, body string"
    )
    packed_df = pack_documents(df, tokenizer, 1, id_column="n", text_column="body")
    (sequence,) = assemble_sequences(packed_df, pad_id=0).collect()
    assert (sequence.doc_ids, sequence.offsets) == ([None, -2, 5, 5], [0, 2, 4, 6])
    assert len(unpack_token_ids([sequence])) == 8


def test_preserves_out_of_vocabulary_token_ids(spark, tokenizer):
    packed_df = pack_documents(
        documents(spark, ["a b c"]), tokenizer, 70_000, capacity=3
    )
    assert unpack_token_ids(sorted(packed_df.collect())) == [
        *load_reference_encoder(TOKENIZER_FILE)("a b c"),
        70_000,
    ]


def test_handles_empty_input(spark, tokenizer):
    assert pack_documents(documents(spark, []), tokenizer, 1).collect() == []


def test_hilbert_order_groups_similar_documents(spark, tokenizer):
    rng = random.Random(3)
    languages = list(SYLLABLES) * 100
    docs_df = documents(spark, [prose(rng, 300, language) for language in languages])
    first_chunks_df = (
        pack_documents(docs_df, tokenizer, 1)
        .filter("start = 0")
        .sort("sequence_id", "offset")
    )
    assert (
        len(list(groupby(languages[row.doc_id] for row in first_chunks_df.collect())))
        < 30
    )


@pytest.mark.parametrize("dimensions, bits", [(1, 3), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert all(abs(a - b).sum() == 1 for a, b in pairwise(cells[keys.argsort()]))
