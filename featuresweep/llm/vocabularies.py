"""Broadcast tokenizer files to executors and split texts at safe token boundaries.

Files are read on the driver, so executors do not need a local copy.
"""

import json
import os
import re
import string
from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import cached_property
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from featuresweep.llm.texts import (
    PieceCache,
    as_objects,
    to_binary_array,
    get_text_buffers,
)

MAX_FILE_BYTES = 64 << 20
ID_TYPE = np.dtype("<u4")
LENGTH_TYPE = np.dtype("<i8")

_SPACES, _PUNCTUATION = " \n", ".,!?;:"
# The second-to-last UTF-8 byte of every non-ASCII whitespace character and of U+2581,
# which SentencePiece treats as a space.
_UNICODE_SPACE_BYTES = b"\x80\x81\x96\x9a\xc2"
# Sample words covering every kind of word start and end that pre-tokenizer rules distinguish.
_PROBE_STRINGS = [
    "It's",
    "'s",
    "12",
    "3.",
    "(a)",
    "-",
    "e",
    "́x",
    "ΟΔΟΣ",
    "語。",
    "end",
    "A",
    "!",
]


def vocabulary_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], file_name)


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file after checking that it is small enough to broadcast."""
    if os.path.getsize(path) > MAX_FILE_BYTES:
        raise ValueError(f"{path} is larger than {MAX_FILE_BYTES} bytes.")
    return Path(path).read_bytes()


class WorkerLocal:
    """An object built once per worker from broadcast data and cached across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable, *data):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"data": data})

    def load(self):
        """Return this process's instance, building it on first use."""
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["data"])
        return cache["built"]


class Encoder(ABC):
    """A loaded tokenizer with caches for previously encoded pieces."""

    @abstractmethod
    def encode(self, texts: list[str]) -> list[list[int]]:
        """Return each text's token ids, without added special tokens, truncation or padding."""

    @abstractmethod
    def highest_id(self) -> int:
        """Return the largest token id that ``encode`` can produce."""

    def lengths(self, texts: list[str]) -> list[int]:
        """Return the token count of each text."""
        return list(map(len, self.encode(texts)))

    def encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        """Encode texts that are mostly single words, with the same result as ``encode``."""
        return self.encode(pieces)

    def cut(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts at token boundaries, returning the pieces and each text's offset into them.

        Splits occur before one of the ``separators``: a space or newline with no adjacent
        whitespace, or punctuation after an ASCII letter. Texts without a separator are not split.
        """
        pieces, offsets = self._cut(texts, self.separators)
        return pieces.dictionary_encode(), offsets

    @cached_property
    def separators(self) -> str:
        """Characters that mark a token boundary, verified by splitting a probe string."""
        verified = ""
        for separator in self._token_enders():
            probe = separator.join(_PROBE_STRINGS)
            pieces, _ = self._cut(pa.array([probe]), separator)
            if sum(self.encode(as_objects(pieces)), []) == self.encode([probe])[0]:
                verified += separator
        return verified

    @cached_property
    def piece_lengths(self) -> PieceCache:
        """Cache of token counts per piece, serialized as ``LENGTH_TYPE`` bytes."""

        def pack_lengths(pieces: list[str]) -> list[bytes]:
            return [
                n.to_bytes(LENGTH_TYPE.itemsize, "little") for n in self.lengths(pieces)
            ]

        return PieceCache(pack_lengths)

    @cached_property
    def piece_ids(self) -> PieceCache:
        """Cache of token ids per piece, serialized as ``ID_TYPE`` bytes."""

        def pack_ids(pieces: list[str]) -> list[bytes]:
            return [
                np.array(ids, ID_TYPE).tobytes() for ids in self.encode_pieces(pieces)
            ]

        return PieceCache(pack_ids)

    @abstractmethod
    def _token_enders(self) -> list[str]:
        """Return candidate separator characters based on the tokenizer's definition."""

    def _cut(self, texts: pa.Array, separators: str) -> tuple[pa.Array, np.ndarray]:
        offsets, data = get_text_buffers(texts)
        is_separator = _is_in_byte_set(data, separators.encode())
        non_empty = np.flatnonzero(np.diff(offsets))
        is_separator[offsets[non_empty]] = is_separator[offsets[non_empty + 1] - 1] = (
            False
        )
        splits = np.flatnonzero(is_separator)
        prev_bytes = data[splits - 1]
        after_unicode_space = (prev_bytes > 0x7F) & _is_in_byte_set(
            data[splits - 2], _UNICODE_SPACE_BYTES
        )
        is_isolated = (
            (prev_bytes > 0x20) & (data[splits + 1] > 0x20) & ~after_unicode_space
        )
        after_letter = _is_in_byte_set(prev_bytes, string.ascii_letters.encode())
        splits = splits[np.where(data[splits] <= 0x20, is_isolated, after_letter)]
        splits_before = splits.searchsorted(offsets)
        pieces = to_binary_array(np.insert(splits, splits_before, offsets), data).view(
            pa.string()
        )
        return pieces, splits_before + np.arange(len(offsets))


class _JsonEncoder(Encoder):
    def __init__(self, content: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        normalizer = json.loads(content).get("normalizer") or {"normalizers": []}
        self._is_letterwise = all(
            step["type"] in ("NFC", "Lowercase")
            or step.get("pattern") == {"Regex": r"\s+"}
            for step in normalizer.get("normalizers", [normalizer])
        )

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [encoding.ids for encoding in self._encodings(texts)]

    def highest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    def lengths(self, texts: list[str]) -> list[int]:
        return list(map(len, self._encodings(texts)))

    def encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        """Encode plain words directly with the model, which is 4x faster than the full pipeline."""
        char_map = self._spelling
        tokenize = self._tokenizer.model.tokenize
        alphabet = "".join(map(chr, char_map))
        word_pattern = re.compile(
            f"(?=[{alphabet}]+\\Z)\\s?\\S+" if alphabet else "(?!)"
        )
        matches = list(map(word_pattern.fullmatch, pieces))
        fallback_ids = iter(
            self.encode([piece for piece, match in zip(pieces, matches) if not match])
        )
        return [
            (
                [token.id for token in tokenize(piece.translate(char_map))]
                if match
                else next(fallback_ids)
            )
            for piece, match in zip(pieces, matches)
        ]

    @cached_property
    def _spelling(self) -> dict[int, str]:
        """Translation table that normalizes and pre-tokenizes Latin letters and a leading space.

        Built by probing the normalizer and pre-tokenizer. Empty unless both work per character.
        """
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()

        def preprocess(text: str) -> str:
            normalized = normalizer.normalize_str(text) if normalizer else text
            words = pre_tokenizer.pre_tokenize_str(normalized)
            return words[0][0] if len(words) == 1 else ""

        probe = string.ascii_lowercase * 10
        if not (self._is_letterwise and pre_tokenizer) or preprocess(probe) != probe:
            return {}
        if any(
            token.content.strip().isalpha() or token.content in _SPACES
            for token in added_tokens
        ):
            return {}
        letters = {c: preprocess(c) for c in map(chr, range(0x180)) if c.isalpha()}
        table = {
            c: x
            for c, x in letters.items()
            if x and preprocess(f"{c}a{c}{c}") == f"{x}a{x}{x}"
        }
        table |= {space: x[:-1] for space in _SPACES if (x := preprocess(f"{space}a"))}
        return str.maketrans(table)

    def _encodings(self, texts: list[str]) -> list[tokenizers.Encoding]:
        return self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)

    def _token_enders(self) -> list[str]:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if not pre_tokenizer or any(token.rstrip for token in added_tokens):
            return []
        return [
            char
            for char in _SPACES + _PUNCTUATION
            if not any(char in token.content for token in added_tokens)
            and pre_tokenizer.pre_tokenize_str(f"a{char}b")[0][1] == (0, 1)
            and (
                char in _PUNCTUATION
                or pre_tokenizer.pre_tokenize_str(f".{char}b")[0][1] == (0, 1)
            )
        ]


class _SentencePieceEncoder(Encoder):
    def __init__(self, content: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)

    def highest_id(self) -> int:
        return len(self._model) - 1

    def _token_enders(self) -> list[str]:
        pieces = self._model.id_to_piece(list(range(len(self._model))))
        return [] if any("▁" in piece.lstrip("▁") for piece in pieces) else [" "]

    def _cut(self, texts: pa.Array, separators: str) -> tuple[pa.Array, np.ndarray]:
        """Split texts and strip the space at each split, since the model prepends its own."""
        pieces, offsets = super()._cut(texts, separators)
        is_first = np.zeros(len(pieces), bool)
        is_first[offsets[:-1]] = True
        return pc.if_else(is_first, pieces, pc.utf8_slice_codeunits(pieces, 1)), offsets


_ENCODERS = {".json": _JsonEncoder, ".model": _SentencePieceEncoder}


class Tokenizer(WorkerLocal):
    """A broadcast ``tokenizers`` (.json) or SentencePiece (.model) file, loaded as an ``Encoder``."""

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> Self:
        """Read a tokenizer file and broadcast it to the executors."""
        if (suffix := Path(path).suffix) not in _ENCODERS:
            raise ValueError(f"{path} must end in {' or '.join(_ENCODERS)}.")
        return cls(spark, _ENCODERS[suffix], read_vocabulary(path))


def _is_in_byte_set(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_set)).take(data)
