"""Find near-duplicate embeddings with a subspace pigeonhole join, with no false negatives.

Unit vectors with cosine similarity at least t lie within squared distance 2 - 2t. When split into
blocks, they must be within a block's proportional share of that distance in at least one block. A
random rotation first spreads the differences between vectors evenly across the blocks.

1. Collapse exact duplicates into one node.
2. Range-join each block on a grid, shuffling only that block's coordinates.
3. Join candidate nodes back to their full vectors and verify the cosine similarity.

Coordinates are quantized to integers, so all tasks agree on the first block and the unique grid
cell in which a pair is a candidate. Each edge is thus counted once without materializing the pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    count,
    expr,
    lit,
    monotonically_increasing_id,
)

from featuresweep.learners.numeric import to_list_array
from featuresweep.llm.components import connected_components, local_components
from featuresweep.llm.texts import splitmix64
from featuresweep.llm.tiles import (
    replicate_to_tiles,
    apply_per_tile,
    get_tile_pair_mask,
)
from featuresweep.operators.joins import lookup_join
from featuresweep.sources.workspace import materialize

_UNIT = 1 << 14
# Maximum grid cell width, in search radii. Wider cells replicate fewer vectors to their neighbours.
_CELL_RADII = 4
# Each label's grid is refined until cells hold about _CELL_POINTS points. A refinement step splits
# one more of a block's axes or, once all are split, narrows the cells towards one radius. Each step
# divides the points per cell by _THINNING_PER_STEP and increases shuffle volume by about 25%.
_CELL_POINTS = 768
_THINNING_PER_STEP = 1.75
_MAX_GRID_AXES = 8

_CELLS = (
    "bucket bigint, node bigint, block int, moves int, radius int, part array<smallint>"
)
_CANDIDATES = "tile bigint, side tinyint, node bigint, block int, moves int"
_LINKS = "node bigint, id bigint, root bigint, links bigint"


def deduplicate_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = None,
    block_size: int = 8,
) -> DataFrame:
    """Cluster near-duplicate embeddings and flag the rows to keep.

    Vectors match if they have the same length and label and their double-precision cosine
    similarity is at least ``min_cosine``. ``block_size`` affects performance only.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other rows it matches),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (true for that id).
    A row matches nothing if its id or label is null, or its vector is null, empty, zero or contains
    a null or non-finite value. Duplicate rows match each other; rows that share an id form one
    graph node. Other columns are ignored regardless of name, and empty input produces empty output.
    """
    if not 0 < min_cosine < 1 or block_size < 1:
        raise ValueError(
            "min_cosine must lie between 0 and 1, and a block needs an axis."
        )
    search = _SimilaritySearch(min_cosine, block_size)
    input_df = embeddings.select(
        embeddings[id_column].cast("bigint").alias("vec_id"),
        embeddings[vector_column].alias("vector"),
        (embeddings[label_column] if label_column else lit(0)).alias("label"),
    )
    valid_df = input_df.dropna().filter(
        "exists(vector, x -> x != 0) AND forall(vector, x -> abs(x) < double('inf'))"
    )
    nodes = materialize(
        valid_df.groupBy("label", "vector")
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
        .withColumn("point", arrow_udf(_quantize_vectors, "array<smallint>")("vector"))
        .withColumn("node", monotonically_increasing_id())
    )

    points = nodes.selectExpr("node", "xxhash64(label, size(point)) AS space", "point")
    resolution_expr = (
        f"ceil(log({_THINNING_PER_STEP}, count(*) / {_CELL_POINTS})) AS fineness"
    )
    points = lookup_join(
        points, points.groupBy("space").agg(expr(resolution_expr)), "space"
    )
    cells = points.mapInArrow(search.grid_cells, _CELLS).withColumn(
        "settled", lit(False)
    )
    tiles = replicate_to_tiles(cells, 2 * _CELL_POINTS).drop("bucket", "settled")
    candidates = apply_per_tile(tiles, search.with_candidates, _CANDIDATES)
    matches = materialize(
        apply_per_tile(
            candidates.join(nodes.drop("label"), "node"), search.links, _LINKS
        )
    )

    degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(matches.select("id", "root")).toDF(
        "first_id", "component"
    )
    enriched_nodes = nodes.join(degrees, "node", "left").join(
        components, "first_id", "left"
    )
    duplicates = enriched_nodes.filter("copies > 1 OR links > 0").withColumn(
        "has_id", lit(True)
    )
    return (
        input_df.withColumn("has_id", input_df.vec_id.isNotNull())
        .join(duplicates, ["label", "vector", "has_id"], "left")
        .selectExpr(
            "vec_id",
            "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
            "coalesce(component, first_id, vec_id) AS component_id",
        )
        .selectExpr("*", "vec_id <=> component_id AS kept")
    )


@dataclass(frozen=True)
class _SimilaritySearch:
    min_cosine: float
    block_size: int

    def radius(self, block_dimensions: int, dimensions: int) -> int:
        """Return a block's search radius, padded for the quantization error of both vectors."""
        squared_radius = (2 - 2 * self.min_cosine) * block_dimensions / dimensions
        return (
            math.ceil(_UNIT * math.sqrt(squared_radius) + math.sqrt(block_dimensions))
            + 1
        )

    def grid_cells(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Assign each block of each point to its grid cell and to lower cells within the radius.

        Two points are compared in the cell with the lower of their indices on every axis. ``moves``
        is a bitmask of the axes on which a replica was shifted down, so the two masks are disjoint
        in that cell.
        """
        for batch in batches:
            scalars = np.array(
                [batch[name].to_numpy() for name in ("node", "space", "fineness")]
            )
            for rows, points in _group_by_length(batch["point"]):
                nodes, spaces, fineness = scalars[:, rows]
                for block, coords in enumerate(self._blocks(points)):
                    radius = self.radius(coords.shape[1], points.shape[1])
                    row, shift_masks, cells = _find_neighbor_cells(
                        coords[:, :_MAX_GRID_AXES], fineness, radius
                    )
                    columns = {
                        "bucket": (splitmix64(spaces[row] + block) + cells).view(
                            np.int64
                        ),
                        "node": nodes[row],
                        "block": np.full(len(row), block, np.int32),
                        "moves": shift_masks.astype(np.int32),
                        "radius": np.full(len(row), radius, np.int32),
                        "part": to_list_array(coords[row]),
                    }
                    yield pa.record_batch(columns)

    def with_candidates(self, tile: pa.Table) -> pa.Table:
        """Filter a tile to the rows within the search radius of another row."""
        left, right, mask = _range_join(
            tile, _to_matrix(tile["part"]), tile["radius"][0].as_py()
        )
        rows = np.union1d(left[mask.any(axis=1)], right[mask.any(axis=0)])
        return tile.select(["tile", "side", "node", "block", "moves"]).take(rows)

    def links(self, tile: pa.Table) -> pa.Table:
        """Verify candidate pairs not seen in earlier blocks, then count and cluster the matches."""
        points = _to_matrix(tile["point"])
        block = tile["block"][0].as_py()
        block_coords = self._blocks(points)
        radii = [
            self.radius(coords.shape[1], points.shape[1]) for coords in block_coords
        ]
        left, right, mask = _range_join(tile, block_coords[block], radii[block])
        for coords, radius in zip(block_coords[:block], radii):
            if mask.any():
                mask &= ~_is_within_radius(coords[left], coords[right], radius)
        left, right, mask = _drop_unmatched_points(left, right, mask)
        vectors = _rescale_vectors(_to_matrix(tile["vector"]))
        norms = np.linalg.norm(vectors, axis=1)
        cosines = vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        left_idx, right_idx = np.nonzero(mask & (cosines >= self.min_cosine))
        src, dst = left[left_idx], right[right_idx]

        ids = tile["first_id"].to_numpy()
        counts = tile["copies"].to_numpy()
        n_nodes = len(tile)
        degrees = np.bincount(src, counts[dst], n_nodes) + np.bincount(
            dst, counts[src], n_nodes
        )
        components = local_components(src, dst, n_nodes)
        roots = ids.copy()
        np.minimum.at(roots, components, ids)
        columns = {"node": tile["node"], "id": ids, "root": roots[components]}
        return pa.table(columns | {"links": degrees.astype(np.int64)}).filter(
            degrees > 0
        )

    def _blocks(self, points: np.ndarray) -> list[np.ndarray]:
        return np.hsplit(
            points, range(self.block_size, points.shape[1], self.block_size)
        )


def _quantize_vectors(vectors: pa.Array) -> pa.Array:
    """Rotate and normalize vectors, then quantize them in steps of 1 / ``_UNIT``."""
    row_indices, points = [], []
    for rows, matrix in _group_by_length(vectors):
        rotated = _rescale_vectors(matrix) @ _random_rotation_matrix(matrix.shape[1])
        rotated *= _UNIT / np.linalg.norm(rotated, axis=1, keepdims=True)
        row_indices.append(rows)
        points.append(to_list_array(np.rint(rotated).astype(np.int16)))
    return pa.concat_arrays(points).take(np.concatenate(row_indices).argsort())


def _random_rotation_matrix(dimensions: int) -> np.ndarray:
    return np.linalg.qr(
        np.random.default_rng(0).standard_normal((dimensions, dimensions))
    ).Q


def _find_neighbor_cells(
    part: np.ndarray, fineness: np.ndarray, radius: int
) -> tuple[np.ndarray, ...]:
    """Return the source row, shift bitmask and cell hash of each replica.

    On axes that its grid does not split, a point is placed in cell 0, away from any boundary. Those
    axes add nothing to the hash, so it is independent of the grids of other points.
    """
    n_axes = fineness.clip(1)
    extra_steps = (fineness - part.shape[1]).clip(0)
    cell_widths = (radius * _CELL_RADII**2 // (_CELL_RADII + extra_steps)).clip(radius)
    points = part[:, : n_axes.max()].astype(np.int64)
    points[np.arange(points.shape[1]) >= n_axes[:, None]] = 2 * radius
    base_cells, offsets = np.divmod(points, cell_widths[:, None])
    shifts = np.arange(1 << points.shape[1])[:, None] >> np.arange(points.shape[1]) & 1
    row, shift_masks = np.nonzero(np.square(offsets) @ shifts.T <= radius**2)
    cells = (base_cells[row] - shifts[shift_masks]).astype(np.uint64)
    return row, shift_masks, cells @ splitmix64(np.arange(points.shape[1]))


def _range_join(
    tile: pa.Table, part: np.ndarray, radius: int
) -> tuple[np.ndarray, ...]:
    left, right, mask = get_tile_pair_mask(tile)
    shift_masks = tile["moves"].to_numpy()
    mask &= (shift_masks[left, None] & shift_masks[right]) == 0
    return left, right, mask & _is_within_radius(part[left], part[right], radius)


def _is_within_radius(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Return a mask of integer point pairs within ``radius``. All sums are exact as doubles."""
    left = left.astype(float)
    right = right.astype(float)
    scores = left @ (2 * right.T) - np.square(right).sum(axis=1)
    return scores >= np.square(left).sum(axis=1, keepdims=True) - radius**2


def _drop_unmatched_points(
    left: np.ndarray, right: np.ndarray, mask: np.ndarray
) -> tuple:
    left_matched = mask.any(axis=1)
    right_matched = mask.any(axis=0)
    return (
        left[left_matched],
        right[right_matched],
        mask[left_matched][:, right_matched],
    )


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to double and scale near 1 by a power of two, so squares don't overflow or underflow."""
    vectors = vectors.astype(float)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _group_by_length(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    lengths = vectors.value_lengths().to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, _to_matrix(vectors.take(rows))


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)
