"""Tests comparing token counts with the reference tokenizer libraries on unsplit texts."""

from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from featuresweep.llm import texts, vocabularies
from featuresweep.llm.token_counts import token_count
from featuresweep.llm.vocabularies import Tokenizer, read_vocabulary, vocabulary_path
from tests.llm.corpora import collect_column, documents, make_sample_texts

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
FRAGMENTS = [*" \n\t\r.,!?;:'aZé1▁Σ\xa0　   \x85́", "'s", "<|endoftext|>"]


def load_reference_encoder(name: str):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=vocabulary_path(name)
        ).encode
    tokenizer = tokenizers.Tokenizer.from_file(vocabulary_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def own_encoder(name: str) -> vocabularies.Encoder:
    return vocabularies._ENCODERS[Path(name).suffix](
        read_vocabulary(vocabulary_path(name))
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_token_counts_match_reference_library(spark, name):
    corpus = make_sample_texts()
    encode = load_reference_encoder(name)
    count_col = token_count("text", Tokenizer.from_file(spark, vocabulary_path(name)))
    assert collect_column(documents(spark, corpus), count_col) == [
        len(encode(t or "")) for t in corpus
    ]
    assert collect_column(documents(spark, []), count_col) == []


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=300, deadline=None, database=None)
@given(
    corpus=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=4
    )
)
def test_splitting_preserves_token_ids(name, corpus):
    encoder = own_encoder(name)
    pieces, offsets = encoder.cut(pa.array(corpus, pa.string()))
    ids = encoder.encode_pieces(pieces.to_pylist())
    assert " " in encoder.separators
    assert [sum(ids[a:b], []) for a, b in zip(offsets, offsets[1:])] == encoder.encode(
        corpus
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES[:2])
def test_plain_word_token_ids_match_full_pipeline(name):
    encoder = own_encoder(name)
    chars = [chr(code_point) for code_point in range(0x41, 0x190)]
    words = [f"{prefix}{c}Th{c}" for prefix in ("", " ", "\n") for c in chars] + [
        "ab" * 500,
        "a b",
    ]
    assert len(encoder._spelling) > 200
    assert encoder.encode_pieces(words) == encoder.encode(words)


def test_excludes_separators_that_tokens_can_span():
    tokenizer = tokenizers.Tokenizer.from_file(vocabulary_path(TOKENIZER_FILES[0]))
    tokenizer.add_tokens(["New York", "e.g"])
    assert (
        vocabularies._JsonEncoder(tokenizer.to_str().encode()).separators == "\n,!?;:"
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(
        False, use_regex=False
    )
    assert vocabularies._JsonEncoder(tokenizer.to_str().encode()).separators == ""


def test_batches_are_balanced_by_bytes_not_rows():
    corpus = pa.array(["x" * 100_000] * 40 + ["x" * 1000] * 4000)
    batches = list(texts.batch_by_bytes(corpus))
    assert pa.concat_arrays(batches) == corpus
    assert all(0.75 < batch.nbytes / texts.BATCH_BYTES < 1.15 for batch in batches)


def test_cache_eviction_preserves_results(monkeypatch):
    monkeypatch.setattr(texts, "_REMEMBERED_PIECES", 40)
    piece_cache = texts.PieceCache(
        lambda pieces: [bytes(int(piece)) for piece in pieces]
    )
    for start in [*range(0, 500, 5), *range(500, 0, -5)]:
        numbers = [0, *range(start, start + 9)]
        assert piece_cache(pa.array(map(str, numbers))).to_pylist() == list(
            map(bytes, numbers)
        )
    assert len(piece_cache._pieces) < 50


def test_cache_computes_only_new_or_oversized_pieces():
    misses, long_piece = [], b"x" * 40
    piece_cache = texts.PieceCache(lambda pieces: misses.extend(pieces) or pieces)
    for pieces in ([b"a", b"", long_piece], [b"", b"b", b"a", long_piece], [b"b"], []):
        assert piece_cache(pa.array(pieces, pa.binary())).to_pylist() == pieces
    assert misses == [b"a", b"", long_piece, b"b", long_piece]


def test_rejects_unsupported_file_extension(spark):
    with pytest.raises(ValueError, match="must end in"):
        Tokenizer.from_file(spark, vocabulary_path("byte_bpe_50k.tiktoken"))
