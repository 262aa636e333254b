"""Cluster documents by the Jaccard similarity of their word shingles, with no false negatives.

Candidate pairs come from a pigeonhole join of parity sketches (see ``parity_sketches``).

1. Deduplicate documents with identical shingle sets, keeping the smallest id.
2. Count sketch parts across the corpus. A document with more unique parts than its ``allowance``
   (maximum distance) cannot match. This prunes most documents without shuffling their texts.
3. Join the remaining documents on their ``allowance + 1`` rarest parts (prefix filtering). Parts
   that come from boilerplate are frequent, so they are excluded from the join.
4. Verify pairs that share a part and pass the Hamming bound against their full sets. Only edges
   between components matter, so thousands of near-duplicates cost about one verification each.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, dense_rank, desc, expr, log
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from featuresweep.llm.components import connected_components, spanning_forest
from featuresweep.llm.parity_sketches import ParitySketcher, compute_shingle_sets
from featuresweep.llm.texts import batch_by_bytes, get_text_buffers, sanitize_text
from featuresweep.llm.tiles import (
    replicate_to_tiles,
    apply_per_tile_batch,
    iter_tile_pairs,
)
from featuresweep.operators.joins import broadcast_if_small, lookup_join
from featuresweep.sources.workspace import materialize, materialize_with_size

_STRIPE_ROWS = 512
_PAIRS = "node bigint, other bigint"


def cluster_by_jaccard(
    documents: DataFrame,
    n_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster documents whose sets of ``n_words``-word shingles meet a Jaccard threshold.

    Returns one row per input row with ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    id in its connected component. Words are split on ASCII whitespace and A-Z are lowercased; a
    text shorter than ``n_words`` is a single shingle. Texts are not truncated, shingles are
    compared by 64-bit hash, and the threshold is inclusive.

    Null, empty and whitespace-only texts and rows with a null id never match. Duplicate rows are
    preserved, as are different texts that share an id, whose matches all apply to that id. Other
    columns are ignored. Empty input returns an empty result.
    """
    sketcher = ParitySketcher(n_words, threshold)
    texts = documents.select(
        documents[id_column].cast("bigint").alias("node"),
        sanitize_text(documents[text_column]).alias("text"),
    )
    summaries = materialize(_summarize_shingle_sets(sketcher, texts))
    canonical_ids = (
        summaries.dropna().groupBy("digest").agg(F.min("node").alias("first_id"))
    )
    candidates = _filter_candidate_documents(sketcher, texts.dropna(), summaries)
    candidate_ids = canonical_ids.selectExpr("first_id AS node").join(
        candidates, "node", "semi"
    )
    candidate_texts = texts.join(
        broadcast_if_small(*materialize_with_size(candidate_ids)), "node", "semi"
    )
    components = _find_components(
        sketcher, materialize(_compute_sketches(sketcher, candidate_texts))
    )
    clusters = canonical_ids.join(
        components.toDF("first_id", "component"), "first_id", "left"
    )
    return lookup_join(summaries, clusters, "digest", "left").selectExpr(
        "node AS doc_id",
        "n_shingles",
        "coalesce(component, first_id, node) AS component_id",
    )


def _summarize_shingle_sets(sketcher: ParitySketcher, texts: DataFrame) -> DataFrame:
    """Return each shingle set's size, per-band allowance and digest (null if it cannot match)."""

    def build_rows(node: int | None, shingles: np.ndarray) -> Iterator[tuple]:
        size = len(shingles)
        bands = sketcher.bands(len(shingles))
        digest = xxhash.xxh3_128_digest(shingles) if size and node is not None else None
        yield node, size, digest, [(b, sketcher.allowance(size, b)) for b in bands]

    band_type = "struct<band: int, allowance: int>"
    schema = f"node bigint, n_shingles bigint, digest binary, bands array<{band_type}>"
    return _flat_map_shingle_sets(sketcher, texts, build_rows, schema)


def _filter_candidate_documents(
    sketcher: ParitySketcher, texts: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Return ids of documents whose count of unique parts is within the allowance in any band."""

    def build_rows(node: int, shingles: np.ndarray) -> Iterator[tuple]:
        for band in sketcher.bands(len(shingles)):
            yield node, band, sketcher.keys(shingles, band)

    parts = _flat_map_shingle_sets(
        sketcher, texts, build_rows, "node bigint, band int, keys array<bigint>"
    )
    singleton_parts = (
        parts.selectExpr("node", "band", "explode(keys) AS key")
        .groupBy("band", "key")
        .agg(F.min("node").alias("node"), count("*").alias("holders"))
        .where("holders = 1")
    )
    decrements = singleton_parts.selectExpr("node", "band", "-1 AS allowance")
    allowance_deltas = summaries.selectExpr("node", "inline(bands)").union(decrements)
    remaining_allowance = allowance_deltas.groupBy("node", "band").agg(
        F.sum("allowance").alias("left_over"),
        expr("count_if(allowance >= 0) AS n_texts"),
    )
    return remaining_allowance.where("left_over >= 0 OR n_texts > 1").select("node")


def _compute_sketches(sketcher: ParitySketcher, texts: DataFrame) -> DataFrame:
    """Compute each document's shingles and its per-band sketches and join keys."""

    def build_rows(node: int, shingles: np.ndarray) -> Iterator[tuple]:
        size = len(shingles)
        bands = [
            {
                "entry": xxhash.xxh3_64_intdigest(shingles, band) - 2**63,
                "allowance": sketcher.allowance(size, band),
                "sketch": sketcher.sketch(shingles, band).tobytes(),
                "keys": sketcher.keys(shingles, band),
            }
            for band in sketcher.bands(size)
        ]
        yield node, size, shingles.tobytes(), bands

    band_type = (
        "struct<entry: bigint, allowance: int, sketch: binary, keys: array<bigint>>"
    )
    schema = f"node bigint, size bigint, shingles binary, bands array<{band_type}>"
    return _flat_map_shingle_sets(sketcher, texts, build_rows, schema)


def _find_components(sketcher: ParitySketcher, shingle_sets: DataFrame) -> DataFrame:
    """Find connected components in up to three passes over buckets that span multiple components.

    The first pass compares each set with one leader. In the second, each tile emits a spanning
    forest of its closest pairs. The third checks all pairs that pass the Hamming bound and are
    still in different components, and is only needed where a second-pass pair failed verification.
    """
    entries = shingle_sets.selectExpr(
        "node", "size", "inline(arrays_zip(bands.entry, bands.sketch))"
    )
    entries = entries.toDF("node", "size", "entry", "sketch")
    postings = materialize(_build_prefix_postings(shingle_sets))
    edges = materialize(
        _verify_pairs(
            sketcher, _find_leader_pairs(sketcher, postings, entries), shingle_sets
        )
    )
    components = connected_components(edges)
    for forest_only in (True, False):
        postings, n_unresolved = materialize_with_size(
            _filter_multi_component_buckets(postings, components)
        )
        if not n_unresolved:
            break
        tiles = replicate_to_tiles(postings, _STRIPE_ROWS).join(
            entries, ["entry", "node"]
        )
        find_candidates = partial(_find_candidate_pairs, sketcher, forest_only)
        pairs = materialize(
            apply_per_tile_batch(tiles, find_candidates, _PAIRS).distinct()
        )
        edges, n_edges = materialize_with_size(
            _verify_pairs(sketcher, pairs, shingle_sets)
        )
        if n_edges:
            components = connected_components(components.union(edges))
        if n_edges == pairs.count():
            break
    return components


def _find_leader_pairs(
    sketcher: ParitySketcher, postings: DataFrame, entries: DataFrame
) -> DataFrame:
    """Pair each entry with the most typical entry in its buckets, subject to the Hamming bound."""
    bucket_leaders = postings.groupBy("bucket").agg(
        expr("max(struct(typicality, entry)) AS best")
    )
    leaders = (
        lookup_join(postings, bucket_leaders, "bucket")
        .where("best.entry != entry")
        .groupBy("entry")
        .agg(expr("max(best).entry AS leader"))
    )
    leader_entries = entries.toDF("other", "other_size", "leader", "other_sketch")
    pairs = leaders.join(entries, "entry").join(leader_entries, "leader")
    sketches = pairs.selectExpr(
        "node", "other", "size + other_size", "sketch", "other_sketch"
    )
    return _filter_similar_pairs(
        sketcher, sketches, lambda a, b: np.bitwise_count(a ^ b).sum()
    )


def _find_candidate_pairs(
    sketcher: ParitySketcher, thrifty: bool, tiles: pa.RecordBatch
) -> pa.RecordBatch:
    """Return cross-component pairs that pass the Hamming bound.

    If ``thrifty`` is set, return only a spanning forest of the closest pairs.
    """
    offsets, data = get_text_buffers(tiles["sketch"])
    n_parts = np.diff(offsets) // 8
    sizes = tiles["size"].to_numpy()
    sketches = np.zeros((len(tiles), n_parts.max()), np.uint64)
    sketches[np.arange(n_parts.max()) < n_parts[:, None]] = data.view(np.uint64)
    components = np.unique(tiles["component"].to_numpy(), return_inverse=True)[1]
    candidates = []
    for left, right in iter_tile_pairs(tiles):
        trimmed = sketches[:, : n_parts[left].max(initial=0)]
        hamming = np.bitwise_count(trimmed[left] ^ trimmed[right]).sum(
            axis=1, dtype=np.int64
        )
        distances = np.maximum(hamming, abs(sizes[left] - sizes[right]))
        summed_sizes = sizes[left] + sizes[right]
        mask = sketcher.could_link(distances, summed_sizes) & (
            components[left] != components[right]
        )
        candidates.append(
            (left[mask], right[mask], distances[mask] / summed_sizes[mask])
        )
    left, right, normalized_distances = map(np.concatenate, zip(*candidates))
    pairs = np.stack([left, right])[:, normalized_distances.argsort(kind="stable")]
    if thrifty:
        pairs = pairs[:, spanning_forest(*components[pairs], len(tiles))]
    min_ids, max_ids = np.sort(tiles["node"].to_numpy()[pairs], axis=0)
    return pa.record_batch({"node": max_ids, "other": min_ids})


def _verify_pairs(
    sketcher: ParitySketcher, pairs: DataFrame, shingle_sets: DataFrame
) -> DataFrame:
    """Return the distinct pairs whose full shingle sets meet the Jaccard threshold."""
    shingles = shingle_sets.select("node", "size", "shingles")
    joined = pairs.join(shingles, "node").join(
        shingles.toDF("other", "other_size", "others"), "other"
    )
    return _filter_similar_pairs(
        sketcher,
        joined.selectExpr("node", "other", "size + other_size", "shingles", "others"),
        lambda a, b: len(np.setxor1d(a, b, assume_unique=True)),
    ).distinct()


def _filter_similar_pairs(
    sketcher: ParitySketcher, pairs: DataFrame, distance_fn: Callable[..., int]
) -> DataFrame:
    """Filter ``(node, other, summed size, array, array)`` rows by the distance between arrays."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, _, summed_sizes, *array_columns = batch.columns
            arrays = [
                (np.frombuffer(x.as_buffer(), np.uint64) for x in column)
                for column in array_columns
            ]
            distances = np.fromiter(map(distance_fn, *arrays), np.int64)
            is_similar = sketcher.could_link(distances, summed_sizes.to_numpy())
            yield batch.select(["node", "other"]).filter(is_similar)

    return pairs.mapInArrow(filter_batches, _PAIRS)


def _flat_map_shingle_sets(
    sketcher: ParitySketcher, texts: DataFrame, build_rows: Callable, schema: str
) -> DataFrame:
    """Apply ``build_rows`` to each document's id and shingle set, and flatten the results."""
    row_type = to_arrow_type(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = iter(batch["node"].to_pylist())
            for chunk in batch_by_bytes(batch["text"]):
                sets_with_ids = zip(
                    compute_shingle_sets(chunk, sketcher.n_words), nodes
                )
                rows = [
                    row
                    for shingles, node in sets_with_ids
                    for row in build_rows(node, shingles)
                ]
                yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return texts.mapInArrow(map_batches, schema)


def _build_prefix_postings(shingle_sets: DataFrame) -> DataFrame:
    """Return a ``bucket`` posting per shared part among each entry's rarest, with its typicality.

    Similar sets differ in at most ``allowance`` parts, so under any global ordering of the parts,
    their first shared part is among the first ``allowance + 1`` of both sets.
    """
    inline_expr = "inline(arrays_zip(bands.entry, bands.allowance, bands.keys))"
    parts = shingle_sets.selectExpr(
        "node", f"{inline_expr} AS (entry, allowance, keys)"
    ).selectExpr(
        "node", "entry", "allowance", "size(keys) AS n_parts", "explode(keys) AS bucket"
    )
    shared_buckets = (
        parts.groupBy("bucket").agg(count("*").alias("holders")).where("holders > 1")
    )
    entry_window = Window.partitionBy("entry")
    window_columns = {
        "from_last": dense_rank().over(entry_window.orderBy(desc("holders"), "bucket")),
        "typicality": F.sum(log("holders")).over(entry_window).cast("float"),
    }
    ranked = lookup_join(parts, shared_buckets, "bucket").withColumns(window_columns)
    return ranked.where("from_last >= n_parts - allowance").select(
        "bucket", "entry", "node", "typicality"
    )


def _filter_multi_component_buckets(
    postings: DataFrame, components: DataFrame
) -> DataFrame:
    """Return postings of multi-component buckets, flagging each one's largest as ``settled``.

    Similar documents share many buckets, so buckets with identical members are deduplicated.
    """
    labelled = postings.select("bucket", "entry", "node").join(
        components, "node", "left"
    )
    labelled = labelled.withColumn("component", coalesce("component", "node"))
    component_stats = labelled.groupBy("bucket", "component").agg(
        count("*").alias("size"),
        F.sum(col("entry").cast("decimal(38)")).alias("members"),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        count("*").alias("n_groups"),
        F.sum("members").alias("members"),
        expr("max(struct(size, component)).component AS largest"),
    )
    unresolved = bucket_stats.where("n_groups > 1").groupBy("members", "largest")
    return lookup_join(
        labelled, unresolved.agg(F.min("bucket").alias("bucket")), "bucket"
    ).selectExpr(
        "bucket", "entry", "node", "component", "component = largest AS settled"
    )
