"""Pack documents into training sequences so that similar documents are adjacent.

Each document's hashed token counts are randomly projected to a low-dimensional space, and its
Hilbert curve index in that space is its sort key. Documents are concatenated in that order and
split into sequences, so only the final sequence can need padding.

Output token ids are packed as little-endian uint32 bytes, the layout that training loaders
memory-map. Intermediate data uses the smallest integer type that fits the vocabulary.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)

from featuresweep.llm.hilbert import hilbert_keys
from featuresweep.llm.ordering import with_exclusive_prefix_sum
from featuresweep.llm.sparse import SparseRows, Tokens
from featuresweep.llm.texts import (
    to_binary_array,
    concat_segments,
    splitmix64,
    get_text_buffers,
    apply_text_udf,
)
from featuresweep.llm.vocabularies import ID_TYPE, Tokenizer
from featuresweep.sources.workspace import materialize

_FEATURE_BITS = 14
_DIMENSIONS = 6
_CELL_BITS = 10


def pack_documents(
    documents: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    capacity: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each and pack into sequences of ``capacity`` tokens.

    Returns one row per document chunk: ``doc_id``, the chunk's ``start`` and ``length`` within the
    document's ``doc_tokens`` tokens, its ``ids``, its ``sequence_id`` and its ``offset`` in that
    sequence. A null or empty text produces only ``end_id``, and a long text spans as many sequences
    as needed. Ties on the sort key are broken by document id, nulls first. Duplicate rows are each
    packed. Other columns are ignored regardless of name. Empty input returns an empty result.

    Texts are tokenized once. The range sort shuffles only keys and lengths, and token ids are
    shuffled once, on a unique row number, so duplicates cannot cause partition skew.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    projection = np.random.default_rng(0).standard_normal(
        (1 << _FEATURE_BITS, _DIMENSIONS), "f4"
    )
    compact_dtype = np.min_scalar_type(
        max(tokenizer.load().highest_id(), end_id)
    ).newbyteorder("<")
    encode = partial(_encode_with_sort_keys, tokenizer, projection, compact_dtype)
    bytes_per_id = compact_dtype.itemsize
    encoded = apply_text_udf(
        encode, "struct<ids: binary, key: bigint>", documents[text_column]
    )
    tokenized = documents.select(
        documents[id_column].alias("doc_id"),
        concat(encoded.ids, lit(np.array(end_id, compact_dtype).tobytes())).alias(
            "ids"
        ),
        encoded.key.alias("key"),
    ).selectExpr(
        "*",
        f"length(ids) DIV {bytes_per_id} AS doc_tokens",
        "monotonically_increasing_id() AS row_no",
    )
    tokenized = materialize(tokenized, compression="zstd")
    doc_offsets = with_exclusive_prefix_sum(
        tokenized.drop("ids"), ["key", "doc_id", "row_no"], "doc_tokens"
    )
    first_seq_expr = f"place DIV {capacity}"
    last_seq_expr = f"(place + doc_tokens - 1) DIV {capacity}"
    # Slice before exploding to avoid copying a long document's full token ids into every row.
    chunks_expr = f"""transform(sequence({first_seq_expr}, {last_seq_expr}), n -> struct(
        n AS sequence_id,
        substring(
            ids,
            int(greatest(n * {capacity} - place, 0) * {bytes_per_id} + 1),
            int(least((n + 1) * {capacity} - place, {capacity}) * {bytes_per_id})
        ) AS ids))"""
    upcast_ids = arrow_udf(
        lambda ids: _cast_token_ids(ids, compact_dtype, ID_TYPE), "binary"
    )
    return (
        tokenized.join(
            doc_offsets.selectExpr("row_no", "total_before AS place"), "row_no"
        )
        .selectExpr("doc_id", "doc_tokens", "place", f"inline({chunks_expr})")
        .selectExpr(
            "doc_id",
            f"greatest(sequence_id * {capacity} - place, 0) AS start",
            f"length(ids) DIV {bytes_per_id} AS length",
            "ids",
            "doc_tokens",
            "sequence_id",
            f"greatest(place - sequence_id * {capacity}, 0) AS offset",
        )
        .withColumn("ids", upcast_ids("ids"))
    )


def assemble_sequences(
    chunks: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Merge chunks into one row per ``sequence_id``, with ``ids``, ``n_tokens`` and ``doc_ids``.

    ``offsets`` holds each document's start position, for building attention masks. A short sequence
    is padded to ``capacity`` unless its length is a power of two.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        rpad(ids, (padded_length * ID_TYPE.itemsize).cast("int"), padding).alias("ids"),
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _encode_with_sort_keys(
    tokenizer: Tokenizer, directions: np.ndarray, narrow: np.dtype, texts: pa.Array
) -> pa.Array:
    encoder = tokenizer.load()
    words, bounds = encoder.cut(texts)
    ids = concat_segments(
        encoder.piece_ids(words.dictionary).take(words.indices), bounds
    )
    offsets, data = get_text_buffers(ids)
    row_ids = np.arange(len(texts)).repeat(np.diff(offsets) // ID_TYPE.itemsize)
    tokens = Tokens(splitmix64(data.view(ID_TYPE)), row_ids)
    counts = SparseRows.count([tokens], len(texts), _FEATURE_BITS)
    projected = counts.unit_rows(np.sqrt(counts.values)).times(directions)
    # Projected unit vectors are standard normal; an approximate CDF makes them near-uniform on [0, 1].
    scaled = (1 + np.tanh(0.85 * projected)) / 2
    keys = hilbert_keys(scaled * ((1 << _CELL_BITS) - 1), _CELL_BITS)
    return pa.StructArray.from_arrays(
        [_cast_token_ids(ids, ID_TYPE, narrow), keys], ["ids", "key"]
    )


def _cast_token_ids(
    ids: pa.Array, source_dtype: np.dtype, target_dtype: np.dtype
) -> pa.Array:
    offsets, data = get_text_buffers(ids)
    return to_binary_array(
        offsets // source_dtype.itemsize * target_dtype.itemsize,
        data.view(source_dtype).astype(target_dtype),
    )
