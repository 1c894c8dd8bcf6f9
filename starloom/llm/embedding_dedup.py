"""Exact near-duplicate search over embeddings, using dual-tree traversal of a cover tree per label.

Spark builds the upper levels of each tree until every node (a *cell*) is small enough for one task
(a *block*), and traverses those levels with joins. A pair of cells is pruned if their covering
radii rule out any match, and linked in bulk if they guarantee that all points match. Each block
holds its own subtree (:mod:`starloom.llm.cover_tree`), and tasks continue the traversal from the
remaining block pairs. Neighbouring blocks are shuffled together as a *bundle*, so one copy serves
all their comparisons with another bundle. Identical vectors are deduplicated first, a large cluster
of near duplicates gets its own small-radius cell, and tasks return link counts and spanning forest
edges instead of all pairs.

Pruning efficiency depends on the data. The bounds are ineffective for vectors spread uniformly over
many dimensions, in which case the running time is quadratic in the number of vectors per label.
"""

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from starloom.llm.batches import map_batches
from starloom.llm.corpus import uniform
from starloom.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    TreeLevel,
    chord_distance,
    find_dense_centre,
    farthest_first_traversal,
    find_similar_pairs,
    l2_normalize,
)
from starloom.llm.grouping import spanning_forest_edges, with_component_id
from starloom.operators.joins import lookup, union_all
from starloom.operators.ordering import assign_range_ids, with_running_sums
from starloom.sources.scratch import Scratch

_VALID_EMBEDDING_FILTER = """
    label IS NOT NULL
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))
    AND exists(embedding, x -> x <> 0)
"""
_MAX_CHILDREN = 32
# Estimated size in bytes of a block and its tree. The constant term caps the blocks per bundle.
_BLOCK_BYTES_EXPR = "16384 + size * (4 * size(centre) + 64)"
# By default, Parquet would buffer 100 bundles before its first size check.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(32 << 20),
}
# Approximate sample size for choosing a cell's child centres. All points are then assigned to them.
_CENTRE_SAMPLE_SIZE = 256
# Reduce links to a spanning forest this many rows at a time to bound the pairs held in memory.
_LINKED_ROWS = 128
# Zones around a dense centre. Core points all match each other and never match an outside point.
_CORE, _HALO, _OUTSIDE = range(3)


@dataclass(frozen=True)
class EmbeddingDedupConfig:
    """Vectors match at cosine similarity >= ``least_cosine``. Other fields only tune task size."""

    least_cosine: float = 0.93
    block_size: int = 2048
    bundle_bytes: int = 4 << 20

    @property
    def reach(self) -> float:
        """The maximum Euclidean distance between matching unit vectors."""
        return float(chord_distance(self.least_cosine))


class _CellHierarchy(NamedTuple):
    """The cells at each level, the ``members`` of every cell, and ``points`` assigned to blocks."""

    levels: list[DataFrame]
    members: DataFrame
    points: DataFrame


class _Block(NamedTuple):
    """A cover tree in shuffle format: ``vectors`` keep their input dtype instead of float64."""

    vectors: np.ndarray
    levels: tuple[TreeLevel, ...]
    nodes: np.ndarray
    copies: np.ndarray

    @property
    def tree(self) -> CoverTree:
        return CoverTree(
            l2_normalize(self.vectors), np.arange(len(self.vectors)), self.levels
        )


def find_near_duplicate_vectors(
    vectors: DataFrame, closeness: EmbeddingDedupConfig = EmbeddingDedupConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links`` (match count), ``component_id`` and ``kept`` for each row.

    Rows are compared only if they have the same ``label`` and ``embedding`` length. A row matches
    nothing if its label is null, or its vector is null, zero or has null or non-finite elements.
    ``component_id`` is the smallest id in the connected component, and rows with that id are kept.
    Duplicate rows match each other. A row with a null id is matched normally but never kept. Other
    columns are ignored, and empty input produces an empty result.
    """
    scratch = Scratch(vectors.sparkSession)
    digest = (
        "struct(xxhash64(label, embedding) AS a, xxhash64(1, embedding, label) AS b)"
    )
    hashed = vectors.selectExpr(
        "vec_id",
        "label",
        "embedding",
        f"if({_VALID_EMBEDDING_FILTER}, {digest}, NULL) AS digest",
    )
    points = hashed.groupBy("digest").agg(
        expr("first(to_json(struct(label, size(embedding)))) AS cell"),
        first("embedding").alias("embedding"),
        count("*").alias("copies"),
    )
    id_columns = {"node": monotonically_increasing_id(), "lot": col("digest.a")}
    points = scratch.keep(points.where("digest IS NOT NULL").withColumns(id_columns))

    hierarchy = _build_cell_hierarchy(points.drop("digest"), closeness, scratch)
    candidate_pairs, matched_pairs = _find_candidate_pairs(
        hierarchy.levels, closeness, scratch
    )
    tiles = _build_comparison_tiles(candidate_pairs, hierarchy, closeness, scratch)
    schema = "node long, links long, other long"
    block_links = map_batches(tiles, partial(_compare_block_pairs, closeness), schema)
    links = scratch.keep(
        block_links.unionByName(_link_fully_matched_cells(matched_pairs, hierarchy))
    )

    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    link_counts = points.join(link_counts, "node", "left").selectExpr(
        "digest", "node", "coalesce(links, 0) + copies - 1 AS n_links"
    )
    rows = scratch.keep(
        lookup(hashed.select("vec_id", "digest"), link_counts, "digest").drop("digest")
    )
    edges = links.select("node", "other")
    linked = with_component_id(
        rows.where("n_links > 0"), "vec_id", edges, scratch
    ).drop("node")
    singletons = rows.where("coalesce(n_links, 0) = 0")
    singletons = singletons.selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    is_kept = expr("coalesce(vec_id = component_id, false)")
    return linked.unionByName(singletons).withColumn("kept", is_kept)


def _build_cell_hierarchy(
    points: DataFrame, closeness: EmbeddingDedupConfig, scratch: Scratch
) -> _CellHierarchy:
    """Split cells level by level until every leaf has at most ``block_size`` points."""
    size_aggs = count("*").alias("size"), F.min("lot").alias("first_lot")
    summary_aggs = (
        first("centre", ignorenulls=True).alias("centre"),
        F.max("distance").alias("radius"),
        F.sum("copies").alias("weight"),
        F.min("node").alias("leader"),
    )
    pending = lookup(points, points.groupBy("cell").agg(*size_aggs), "cell", "inner")
    pending = pending.withColumn("zone", lit(_OUTSIDE))
    vector_type = points.schema["embedding"].dataType.simpleString()
    schema = (
        f"lot long, node long, copies long, embedding {vector_type}, "
        "parent string, cell string, zone long, distance double, centre array<double>"
    )
    levels, members, leaf_points = [], [], []
    while True:
        assigned = map_batches(
            _chunk_cells(pending, closeness), partial(_place, closeness), schema
        )
        assigned = scratch.keep(assigned)
        cells = scratch.keep(
            assigned.groupBy("parent", "cell", "zone").agg(*summary_aggs, *size_aggs)
        )
        levels.append(cells)
        members.append(assigned.select("cell", "node", "copies"))

        assigned = lookup(
            assigned, cells.select("cell", "size", "first_lot"), "cell", "inner"
        )
        fits_in_block = col("size") <= closeness.block_size
        leaf_points.append(assigned.where(fits_in_block))
        pending = assigned.where(~fits_in_block)
        if cells.where(~fits_in_block).isEmpty():
            return _CellHierarchy(levels, union_all(members), union_all(leaf_points))


def _chunk_cells(points: DataFrame, closeness: EmbeddingDedupConfig) -> DataFrame:
    """Split each cell into chunks of about ``block_size`` points that share the cell's sample.

    Sampled points are replicated to every chunk of their cell, so a single shuffle delivers both
    the members and the sample.
    """
    num_chunks = ceil(col("size") / closeness.block_size)
    is_sampled = (num_chunks > 1) & (
        uniform("lot", "cell") * col("size") < _CENTRE_SAMPLE_SIZE
    )
    chunk_id = pmod(xxhash64("cell", "lot"), num_chunks)
    assigned = points.withColumns(
        {"sampled": is_sampled | expr("lot = first_lot"), "home": chunk_id}
    )
    target_chunks = when(col("sampled"), sequence(lit(0), num_chunks - 1)).otherwise(
        array("home")
    )
    assigned = assigned.withColumn("chunk", explode(target_chunks))
    chunks = assigned.groupBy("cell", "zone", "size", "chunk").agg(
        _collect_sorted_points("chunk = home").alias("members"),
        _collect_sorted_points("sampled").alias("sample"),
    )
    return chunks.where("size(members) > 0")


def _collect_sorted_points(condition: str = "true") -> Column:
    """Return an aggregate that collects points matching ``condition`` in deterministic order."""
    point = "struct(lot, node, copies, embedding)"
    return expr(f"sort_array(collect_list({point}) FILTER (WHERE {condition}))")


def _find_candidate_pairs(
    levels: list[DataFrame], closeness: EmbeddingDedupConfig, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the block pairs left to compare and the cell pairs the bounds prove to match fully.

    Both DataFrames have the columns ``ours`` and ``theirs``.
    """
    pairs = levels[0].selectExpr("parent AS ours", "parent AS theirs").distinct()
    squared_diffs = (
        "zip_with(ours_child.centre, theirs_child.centre, (a, b) -> (a - b) * (a - b))"
    )
    distance = expr(
        f"sqrt(aggregate({squared_diffs}, 0D, (total, term) -> total + term))"
    )
    margin = col("ours_child.radius") + col("theirs_child.radius") + DISTANCE_TOLERANCE
    leaf_cells, matched_pairs = [], []
    for cells in levels:
        children = union_all([cells, *leaf_cells])
        for side in ("ours", "theirs"):
            child = f"struct(cell, zone, centre, radius) AS {side}_child"
            pairs = lookup(
                pairs, children.selectExpr(f"parent AS {side}", child), side, "inner"
            )
        pairs = pairs.where("ours <> theirs OR ours_child.cell <= theirs_child.cell")
        pairs = pairs.where(
            "ours <> theirs OR abs(ours_child.zone - theirs_child.zone) <= 1"
        )
        pairs = pairs.where(distance - margin <= closeness.reach).select(
            col("ours_child.cell").alias("ours"),
            col("theirs_child.cell").alias("theirs"),
            (distance + margin < closeness.reach).alias("wholly"),
        )
        pairs = scratch.keep(pairs)
        matched_pairs.append(pairs.where("wholly").drop("wholly"))
        # These rows are small but expensive to process, so set the partition count explicitly.
        num_partitions = int(
            cells.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        pairs = (
            pairs.where("NOT wholly")
            .drop("wholly")
            .repartition(num_partitions, "ours", "theirs")
        )
        blocks = cells.where(col("size") <= closeness.block_size)
        leaf_cells.append(blocks.withColumn("parent", col("cell")))
    return pairs, union_all(matched_pairs)


def _build_comparison_tiles(
    pairs: DataFrame,
    hierarchy: _CellHierarchy,
    closeness: EmbeddingDedupConfig,
    scratch: Scratch,
) -> DataFrame:
    """Return one row per bundle pair, including self-pairs, with the block ``pairs`` to compare."""
    blocks = union_all(hierarchy.levels).where(col("size") <= closeness.block_size)
    block_sizes = blocks.selectExpr("cell", f"{_BLOCK_BYTES_EXPR} AS bytes")
    block_sizes = with_running_sums(
        assign_range_ids(block_sizes, ["cell"], scratch), [], ["cell"], {"end": "bytes"}
    )
    bundle_expr = f"(end - bytes) DIV {closeness.bundle_bytes} AS bundle"
    cell_to_bundle = scratch.keep(block_sizes.selectExpr("cell", bundle_expr))

    bundle_points = lookup(
        hierarchy.points, cell_to_bundle, "cell", "inner"
    ).repartition("bundle")
    bundle_points = bundle_points.groupBy("bundle", "cell").agg(
        _collect_sorted_points().alias("members")
    )
    bundle_points = bundle_points.groupBy("bundle").agg(
        expr("collect_list(struct(cell, members)) AS cells")
    )
    bundles = map_batches(
        bundle_points,
        partial(_build_block_trees, closeness),
        "bundle long, blocks binary",
    )
    bundles = scratch.keep(bundles, _LARGE_ROW_PARQUET_OPTIONS)

    for side in ("ours", "theirs"):
        pairs = lookup(
            pairs, cell_to_bundle.toDF(side, f"{side}_bundle"), side, "inner"
        )
    bundle_cols = "ours_bundle", "theirs_bundle"
    tiles = pairs.groupBy(
        least(*bundle_cols).alias("low"), greatest(*bundle_cols).alias("high")
    )
    tiles = scratch.keep(tiles.agg(expr("collect_list(array(ours, theirs)) AS pairs")))
    tiles = lookup(tiles, bundles.toDF("low", "low_blocks"), "low", "inner")
    cross_bundle_tiles = lookup(
        tiles.where("low < high"), bundles.toDF("high", "high_blocks"), "high", "inner"
    )
    return cross_bundle_tiles.unionByName(
        tiles.where("low = high"), allowMissingColumns=True
    )


def _link_fully_matched_cells(
    matched_pairs: DataFrame, hierarchy: _CellHierarchy
) -> DataFrame:
    """Return per-node link counts and spanning edges for fully matched cell pairs."""
    cells = union_all(hierarchy.levels).select("cell", "weight", "leader")
    partners = matched_pairs.selectExpr(
        "stack(2, ours, theirs, theirs, ours) AS (cell, partner)"
    )
    partners = lookup(
        partners.distinct(), cells.toDF("partner", "links", "other"), "partner"
    )
    cell_links = partners.groupBy("cell").agg(
        F.sum("links").alias("links"),
        F.min("other").alias("other"),
        expr("bool_or(cell = partner) AS with_itself"),
    )
    member_links = lookup(hierarchy.members, cell_links, "cell", "inner").selectExpr(
        "node", "links - if(with_itself, copies, 0) AS links", "other"
    )
    leader_links = lookup(partners, cells, "cell")
    return member_links.unionByName(
        leader_links.selectExpr("leader AS node", "0L AS links", "other")
    )


def _place(
    closeness: EmbeddingDedupConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign each point in a chunk to a child of its cell.

    An oversized cell with a dense centre is split into the three zones around that centre. All
    other cells, including core cells and their descendants, are split by nearest centre.
    """
    zone_radii = (
        closeness.reach / 2 - DISTANCE_TOLERANCE,
        closeness.reach * 3 / 2 + DISTANCE_TOLERANCE,
    )
    for row in _iter_rows(batches):
        parent, members = row["cell"].as_py(), row["members"].values
        points = _extract_unit_vectors(members)
        sample = _extract_unit_vectors(row["sample"].values)
        num_blocks = row["size"].as_py() / closeness.block_size
        in_core = row["zone"].as_py() == _CORE
        dense_centre = (
            None
            if in_core or num_blocks <= 1
            else find_dense_centre(sample, zone_radii[_CORE])
        )
        if dense_centre is None:
            centres, child_ids = _assign_to_nearest_centre(
                points, sample, num_blocks, row["chunk"].as_py()
            )
            zones = np.full(len(points), _CORE if in_core else _OUTSIDE)
        else:
            centres = np.array([dense_centre for _ in (_CORE, _HALO, _OUTSIDE)])
            child_ids = zones = np.searchsorted(
                zone_radii, chord_distance(points @ dense_centre)
            )
        is_repeated_child = np.ones(len(members), bool)
        is_repeated_child[np.unique(child_ids, return_index=True)[1]] = False
        yield pa.record_batch(
            {
                field.name: values
                for field, values in zip(members.type, members.flatten())
            }
            | {
                "parent": [parent] * len(members),
                "cell": [f"{parent}/{child_id}" for child_id in child_ids.tolist()],
                "zone": zones,
                "distance": np.linalg.norm(points - centres[child_ids], axis=1),
                "centre": pa.array(list(centres)).take(
                    pa.array(child_ids, mask=is_repeated_child)
                ),
            }
        )


def _assign_to_nearest_centre(
    points: np.ndarray, sample: np.ndarray, blocks: float, chunk_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the child centres and each point's child id. ``blocks`` is the cell size in blocks."""
    num_centres = math.ceil(1.3 * blocks) if blocks > 1 else 1
    order, distances = farthest_first_traversal(
        sample @ sample.T, min(num_centres, _MAX_CHILDREN, len(sample))
    )
    centres = sample[order[distances > DISTANCE_TOLERANCE]]
    nearest = (points @ centres.T).argmax(axis=1)
    # Split a centre with the majority of points into two children so cells shrink at every level.
    sample_counts = np.bincount(
        (sample @ centres.T).argmax(axis=1), minlength=len(centres)
    )
    child_ids = 2 * nearest + (2 * sample_counts > len(sample))[nearest] * (
        chunk_id % 2
    )
    return np.repeat(centres, 2, axis=0), child_ids


def _build_block_trees(
    closeness: EmbeddingDedupConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build each block's cover tree once and serialise the blocks by bundle."""
    for row in _iter_rows(batches):
        blocks = {
            cell["cell"].as_py(): _build_block(cell["members"].values, closeness)
            for cell in row["cells"].values
        }
        yield pa.record_batch(
            {"bundle": [row["bundle"].as_py()], "blocks": [pickle.dumps(blocks)]}
        )


def _build_block(members: pa.StructArray, closeness: EmbeddingDedupConfig) -> _Block:
    tree = CoverTree.build(_extract_unit_vectors(members), closeness.reach / 4)
    nodes, copies = (
        members.field(name).to_numpy()[tree.order] for name in ("node", "copies")
    )
    return _Block(_extract_vectors(members)[tree.order], tree.levels, nodes, copies)


def _compare_block_pairs(
    closeness: EmbeddingDedupConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run a dual-tree traversal for each block pair in a tile."""
    for row in _iter_rows(batches):
        blocks = pickle.loads(row["low_blocks"].as_py())
        if row["high_blocks"].is_valid:
            blocks |= pickle.loads(row["high_blocks"].as_py())
        trees = {cell: block.tree for cell, block in blocks.items()}
        for left_cell, right_cell in row["pairs"].as_py():
            adjacency = find_similar_pairs(
                trees[left_cell], trees[right_cell], closeness.least_cosine
            )
            if left_cell == right_cell:
                adjacency = np.triu(adjacency, k=1)
            yield _summarise_links(adjacency, blocks[left_cell], blocks[right_cell])


def _summarise_links(
    adjacency: np.ndarray, left_block: _Block, right_block: _Block
) -> pa.RecordBatch:
    """Reduce the adjacency matrix of two blocks to per-node link counts and spanning edges."""
    rows = np.flatnonzero(adjacency.any(axis=1))
    columns = np.flatnonzero(adjacency.any(axis=0))
    adjacency = adjacency[np.ix_(rows, columns)]
    left = left_block.nodes[rows]
    right = right_block.nodes[columns]

    spanning_edges = np.empty((0, 2), np.int64)
    for start in range(0, len(rows), _LINKED_ROWS):
        row_idx, col_idx = np.nonzero(adjacency[start : start + _LINKED_ROWS])
        pairs = np.column_stack([left[start + row_idx], right[col_idx]])
        spanning_edges = spanning_forest_edges(np.concatenate([spanning_edges, pairs]))
    link_counts = (
        adjacency @ right_block.copies[columns],
        left_block.copies[rows] @ adjacency,
    )
    return pa.record_batch(
        {
            "node": np.concatenate([left, right, spanning_edges[:, 0]]),
            "links": np.concatenate(
                [*link_counts, np.zeros(len(spanning_edges), np.int64)]
            ),
            "other": np.concatenate([left, right, spanning_edges[:, 1]]),
        }
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (row for batch in batches for row in batch.to_struct_array())


def _extract_vectors(members: pa.StructArray) -> np.ndarray:
    return members.field("embedding").flatten().to_numpy().reshape(len(members), -1)


def _extract_unit_vectors(members: pa.StructArray) -> np.ndarray:
    return l2_normalize(_extract_vectors(members))
