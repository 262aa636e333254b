"""Helpers for processing text batches as Arrow and NumPy arrays in vectorised UDFs."""

import math
from array import array
from collections.abc import Callable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

# A task's intermediate arrays are a few dozen times the size of its current batch.
BATCH_BYTES = 1 << 19
# Per-row overhead added to each text's length when sizing batches.
_ROW_BYTES = 128
# Cache capacity: about 45 MB, including the hash table.
_REMEMBERED_PIECES = 800_000
_SLOTS_PER_PIECE = 5
_LONGEST_REMEMBERED = 32


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return make_valid_utf8(coalesce(text, lit("")))


def apply_text_udf(
    batch_fn: Callable[[pa.Array], pa.Array], result_type: str, text: Column | str
) -> Column:
    """Apply ``batch_fn`` to sanitised, non-null texts in batches of about ``BATCH_BYTES``."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(batch_fn, batch_by_bytes(batch))

    return arrow_udf(process_batches, result_type)(sanitize_text(text))


def batch_by_bytes(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive batches of roughly equal byte size, without splitting any text."""
    cumulative_bytes = get_text_buffers(texts)[0] + _ROW_BYTES * np.arange(
        len(texts) + 1
    )
    split_points = np.linspace(
        0, cumulative_bytes[-1], math.ceil(cumulative_bytes[-1] / BATCH_BYTES) + 1
    )[1:-1]
    for start, stop in pairwise(
        sorted({0, *cumulative_bytes.searchsorted(split_points).tolist(), len(texts)})
    ):
        yield texts[start:stop]


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based offsets and data buffer of a string or binary array without nulls."""
    _, offsets, data = (large_binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(large_binary) + 1, 8 * large_binary.offset
    )
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from offsets and a data buffer, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def concat_segments(pieces: pa.Array, segment_offsets: np.ndarray) -> pa.Array:
    """Concatenate the binary pieces between consecutive segment offsets."""
    offsets, data = get_text_buffers(pieces)
    return to_binary_array(offsets[segment_offsets], data)


def as_objects(values: pa.Array) -> list:
    """Convert strings or binaries to a Python list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace, returning dictionary-encoded words and their row indices."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.not_equal(pc.binary_length(words), 0)
    row_indices = word_lists.value_parent_indices().filter(is_word).to_numpy()
    return words.filter(is_word).dictionary_encode(), row_indices


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string or binary. Dictionary entries are hashed only once."""
    if isinstance(values, pa.DictionaryArray):
        return hash_values(values.dictionary)[values.indices.to_numpy()]
    hashes = map(xxhash.xxh3_64_intdigest, as_objects(values.cast(pa.binary())))
    return np.fromiter(hashes, np.uint64, len(values))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers uniformly over 64 bits using the bijective SplitMix64 mixing function."""
    x = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> shift
        x *= np.uint64(factor)
    x ^= x >> 31
    return x


class PieceCache:
    """Caches the binary results of a batch function for short pieces of text, such as words.

    Most pieces in a batch also occur in earlier batches. Entries are stored in flat buffers, which
    use a third of the memory of a dict, and looked up by hash slot. Frequent pieces appear early,
    so collisions keep the existing entry, and a full cache evicts its newest quarter.
    """

    def __init__(self, batch_fn: Callable[[list], list[bytes]]):
        self._compute = batch_fn
        self._pieces = _BinaryArrayBuilder()
        self._results = _BinaryArrayBuilder()
        self._places = np.full(_SLOTS_PER_PIECE * _REMEMBERED_PIECES, -1, np.int32)

    def __call__(self, pieces: pa.Array) -> pa.Array:
        slots = hash_values(pieces) % len(self._places)
        indices = pa.array(raw_indices := self._places[slots], mask=raw_indices < 0)
        is_miss = pc.not_equal(
            self._pieces.take(indices), pieces.cast(pa.binary())
        ).fill_null(True)
        misses = pieces.filter(is_miss)
        batch_results = map(self._compute, map(as_objects, batch_by_bytes(misses)))
        computed = pa.array(list(chain.from_iterable(batch_results)), pa.binary())
        results = pc.replace_with_mask(self._results.take(indices), is_miss, computed)
        self._remember(misses, slots[is_miss.to_numpy(zero_copy_only=False)], computed)
        return results

    def _remember(self, pieces: pa.Array, slots: np.ndarray, results: pa.Array) -> None:
        if (n_retained := len(self._pieces)) > _REMEMBERED_PIECES:
            n_retained = _REMEMBERED_PIECES * 3 // 4
            self._places[self._places >= n_retained] = -1
        is_short = pc.binary_length(pieces).to_numpy() <= _LONGEST_REMEMBERED
        insert_indices = np.flatnonzero(is_short & (self._places[slots] < 0))
        self._places[slots[insert_indices]] = n_retained + np.arange(
            len(insert_indices)
        )
        self._pieces.replace_from(n_retained, pieces.take(insert_indices))
        self._results.replace_from(n_retained, results.take(insert_indices))


class _BinaryArrayBuilder:
    """Resizable offset and data buffers for an Arrow binary array."""

    def __init__(self):
        self._offsets = array("i", [0])
        self._data = bytearray()

    def __len__(self) -> int:
        return len(self._offsets) - 1

    def take(self, indices: pa.Array) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers).take(indices)

    def replace_from(self, index: int, values: pa.Array) -> None:
        (offsets, data), start = get_text_buffers(values), self._offsets[index]
        self._data[start:] = data.tobytes()
        self._offsets[index:] = array("i", (start + offsets).tolist())
