"""Byte-level BPE encoding and decoding, using a token rank file.

A regex splits each text into *pre-tokens*, which are encoded in two tiers. A minimal perfect hash
resolves those already in the vocabulary, a whole batch at a time. The rest start as a linked list
of bytes, and adjacent pairs are merged in rank order using a heap.
"""

import base64
import heapq
from array import array
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from featuresweep.llm.perfect_hash import PerfectHash
from featuresweep.llm.texts import (
    PieceCache,
    as_objects,
    to_binary_array,
    concat_segments,
    get_text_buffers,
    apply_text_udf,
)
from featuresweep.llm.vocabularies import WorkerLocal, read_vocabulary

# Matches contractions, then letters, digits or symbols with any leading space, then whitespace.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Letters and digits added after Unicode 16. The reference pre-tokenizer for rank files treats them
# as symbols, so this implementation must do the same.
_NEWER_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"""
_NEWER_LETTER = "[%s]" % regex.sub(r"\s*(\w+)", r"\\x{\1}", _NEWER_CODE_POINTS)
_DECODE_BATCH_ROWS = 256


@dataclass(frozen=True)
class ByteBpe:
    """Column functions that encode and decode with one vocabulary. There are no special tokens."""

    vocabulary: WorkerLocal

    @classmethod
    def from_file(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> Self:
        """Load a rank file. Each line holds a base64 token and its rank, which is also its id."""
        lines = (line.split() for line in read_vocabulary(path).splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(f"{path} lacks a token for some byte.")
        return cls(WorkerLocal(spark, Vocabulary.of, ranks, pattern))

    def encode(self, text: Column | str) -> Column:
        """Encode each text as token ids, without truncation. Null or empty text gives no ids.

        Rank ties merge the leftmost pair first, so encoding is deterministic. No other column is
        read, and empty input produces empty output.
        """
        vocabulary = self.vocabulary
        return apply_text_udf(
            lambda texts: vocabulary.load().encode(texts), "array<int>", text
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode each list of token ids to bytes. A null or empty list gives empty bytes.

        The result is binary because a list may end mid-character. It is null if the list contains
        a null or an out-of-vocabulary id.
        """
        vocabulary = self.vocabulary

        def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for start in range(0, len(batch), _DECODE_BATCH_ROWS):
                    yield vocabulary.load().decode(
                        batch.slice(start, _DECODE_BATCH_ROWS)
                    )

        return arrow_udf(decode_ids, "binary")(ids)


@dataclass(frozen=True)
class Vocabulary:
    """Stores ``tokens`` and their ``ids``, ordered by perfect hash slot."""

    lookup: PerfectHash
    tokens: pa.Array
    ids: np.ndarray
    pattern: str

    @classmethod
    def of(cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN) -> Self:
        """Build a vocabulary from token ranks, which must include all 256 single-byte tokens."""
        tokens = pa.array(list(ranks), pa.binary())
        lookup = PerfectHash.build(tokens)
        order = lookup.slots(tokens).argsort()
        return cls(
            lookup, tokens.take(order), np.int32(list(ranks.values()))[order], pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode a batch of texts as token ids, looking up each distinct pre-token once."""
        matches = self._pre_tokens(texts)
        pieces = pa.array(
            list(chain.from_iterable(matches)), pa.binary()
        ).dictionary_encode()
        offsets, data = get_text_buffers(
            self._packed_ids(pieces.dictionary).take(pieces.indices)
        )
        bounds = offsets[np.cumsum([0, *map(len, matches)])] // self.ids.itemsize
        return pa.ListArray.from_arrays(
            pa.array(bounds, pa.int32()), data.view(np.int32)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode a batch of token id lists to bytes."""
        slots = self._slot_by_id[
            ids.flatten().fill_null(-1).to_numpy().clip(-1, self._top + 1)
        ]
        bounds = np.append(0, ids.value_lengths().fill_null(0).to_numpy().cumsum())
        is_valid = np.diff(np.flatnonzero(slots < 0).searchsorted(bounds)) == 0
        return pc.if_else(
            is_valid, concat_segments(self.tokens.take(slots.clip(0)), bounds), None
        )

    def _pre_tokens(self, texts: pa.Array) -> list[list[str]]:
        pattern = regex.compile(self.pattern)
        strings = as_objects(texts)
        matches = list(map(pattern.findall, strings))
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, _NEWER_LETTER)
        ).to_pylist():
            masked = pc.replace_substring_regex(
                texts[row], _NEWER_LETTER, "\uffff"
            ).as_py()
            matches[row] = [
                strings[row][slice(*m.span())] for m in pattern.finditer(masked)
            ]
        return matches

    def _packed_ids(self, pieces: pa.Array) -> pa.Array:
        slots = self.lookup.slots(pieces)
        misses = pc.not_equal(self.tokens.take(slots), pieces)
        direct_ids = to_binary_array(
            np.arange(len(slots) + 1) * self.ids.itemsize, self.ids[slots]
        )
        return pc.replace_with_mask(
            direct_ids, misses, self._merged_ids(pieces.filter(misses))
        )

    @cached_property
    def _merged_ids(self) -> PieceCache:
        ranks = dict(zip(as_objects(self.tokens), self.ids.tolist()))

        def encode_pieces(pieces: list[bytes]) -> list[bytes]:
            return [array("i", merge_bytes(piece, ranks)).tobytes() for piece in pieces]

        return PieceCache(encode_pieces)

    @cached_property
    def _top(self) -> int:
        return int(self.ids.max())

    @cached_property
    def _slot_by_id(self) -> np.ndarray:
        """Map ids to slots, with -1 for unused ids and a trailing -1 for out-of-range ids."""
        slots = np.full(self._top + 2, -1, np.int32)
        slots[self.ids] = np.arange(len(self.ids))
        return slots


def merge_bytes(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Merge the lowest-ranked adjacent pair until no pair forms a token, in O(n log n) steps.

    Segments are identified by their start offset and doubly linked through ``prev`` and ``next_``.
    The heap holds (rank, start, end) for each pair; entries made stale by a merge are skipped.
    """
    size, get_rank = len(piece), ranks.get
    prev = list(range(-1, size))
    next_ = list(range(1, size + 2))
    heap = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(piece[start : start + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = next_[start]
        if middle is None or next_[middle] != end:
            continue
        next_[start], next_[middle], prev[end] = end, None, start
        if start and (rank := get_rank(piece[prev[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev[start], end))
        if end < size and (rank := get_rank(piece[start : next_[end]])) is not None:
            heapq.heappush(heap, (rank, start, next_[end]))
    return [ranks[piece[start:end]] for start, end in enumerate(next_[:size]) if end]
