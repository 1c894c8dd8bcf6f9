"""Main text extraction from web pages using site style trees.

Each host's pages are merged into one tree, following Yi, Liu and Li, "Eliminating Noisy Information
in Web Pages for Data Mining" (2003). A node is important if its styles or its text vary between
pages, as measured by entropy; in template boilerplate, neither varies.

The tree is a table with one row per node, so merging is a group-by with partial aggregation and no
host is collected into one task. Pages with the same nodes share a *layout*, which is pruned once.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import fields
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from starloom.llm.batches import (
    make_arrow_udf,
    map_batches,
    iter_text_slices,
    sanitize_text,
)
from starloom.llm.page_pruning import LayoutNode, PruningConfig, kept_branches
from starloom.llm.page_tree import PageTree, Role
from starloom.operators.joins import lookup
from starloom.sources.scratch import Scratch

_HOST_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]+)"
# Blocks with at least this many non-digit bytes are hashed without digits, so that text differing
# only in numbers, such as dates, counts as identical.
_TEMPLATE_BYTES = 20
# These labels are so generic that nodes with them share a kind only if they are siblings.
_GENERIC_TAGS = ("div", "td")

_FEATURE_TYPE = pa.struct({"feature": pa.int64(), "weight": pa.int32()})
_NODE_TYPE = pa.struct(
    {
        "node": pa.int64(),
        "kind": pa.int64(),
        "parent": pa.int32(),
        "role": pa.int32(),
        "has_headline": pa.bool_(),
        "size": pa.int32(),
        "link_size": pa.int32(),
        "style": pa.int64(),
        "features": pa.list_(_FEATURE_TYPE),
    }
)
_OUTLINE_SCHEMA = pa.schema(
    {"layout": pa.int64(), "wording": pa.int64(), "nodes": pa.list_(_NODE_TYPE)}
)
_BLOCKS_TYPE = pa.list_(pa.struct({"place": pa.int32(), "text": pa.string()}))


def extract_main_text(
    pages: DataFrame, pruning: PruningConfig = PruningConfig()
) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and ``text``, the article's blocks joined by newlines.

    The text is empty if ``html`` is null, is empty or has no article. A page without a host in its
    ``url`` is treated as its own site. Duplicate rows are all returned but count once in the tree.
    Other columns are ignored, and empty input returns an empty result.
    """
    scratch = Scratch(pages.sparkSession)
    host = nullif(regexp_extract(lower("url"), _HOST_PATTERN, 1), lit(""))
    pages = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        xxhash64(coalesce(host, "html")).alias("site"),
        sanitize_text("html").alias("html"),
    )
    outlines = map_batches(
        pages.select("site", "html"),
        _extract_outlines,
        from_arrow_schema(_OUTLINE_SCHEMA),
    )
    deduplicated = outlines.groupBy("layout", "wording").agg(
        F.min("nodes").alias("nodes")
    )
    page_nodes = deduplicated.select(
        "layout", posexplode("nodes").alias("place", "visit")
    )
    page_nodes = scratch.keep(page_nodes.select("layout", "place", "visit.*"))
    layouts = scratch.keep(
        _prune_layouts(page_nodes, build_style_tree(page_nodes), pruning)
    )

    # Parsing the pages a second time is cheaper than materializing their text between passes.
    schema = "page_id long, url string, layout long, blocks array<struct<place: int, text: string>>"
    return lookup(
        map_batches(pages, _extract_text_blocks, schema), layouts, "layout"
    ).selectExpr(
        "page_id",
        "url",
        "array_join(filter(blocks, block -> kept[block.place]).text, '\\n') AS text",
    )


def build_style_tree(page_nodes: DataFrame) -> DataFrame:
    """Aggregate page nodes by ``node`` into a count of ``styles`` and two importance scores.

    ``presentation`` is the entropy of the node's styles. ``content`` is 1 minus the mean entropy of
    its text blocks' distribution across its pages. Both use the node's page count as the logarithm
    base, and both are 1 for a node that appears on only one page.
    """
    by_style = page_nodes.groupBy("node", "style").count()
    style_stats = by_style.groupBy("node").agg(
        count("*").alias("styles"),
        expr("ln(sum(count)) AS base"),
        expr("sum(count * ln(count)) / sum(count) AS sameness"),
    )
    features = page_nodes.select("node", inline("features"))
    by_feature = features.groupBy("node", "feature").agg(
        count("*").alias("pages"), F.sum("weight").alias("weight")
    )
    mean_entropy = expr("sum(weight * ln(pages)) / sum(weight) AS spread")
    return style_stats.join(
        by_feature.groupBy("node").agg(mean_entropy), "node", "left"
    ).selectExpr(
        "node",
        "styles",
        "round(1 - coalesce(try_divide(sameness, base), 0), 9) AS presentation",
        "round(1 - coalesce(try_divide(spread, base), 0), 9) AS content",
    )


def _prune_layouts(
    page_nodes: DataFrame, style_tree: DataFrame, pruning: PruningConfig
) -> DataFrame:
    """Return each ``layout`` with ``kept``, a boolean mask indexed by node position."""

    def prune_batch(layouts: pa.Array) -> pa.Array:
        trees = (
            [LayoutNode(**values) for values in layout.as_py()] for layout in layouts
        )
        return pa.array(
            map(partial(kept_branches, pruning=pruning), trees), pa.list_(pa.bool_())
        )

    layout_nodes = page_nodes.groupBy(
        "layout", "place", "node", "kind", "parent", "role", "has_headline"
    )
    layout_nodes = layout_nodes.agg(
        avg("size").alias("size"), avg("link_size").alias("link_size")
    )
    node_struct = struct(*(field.name for field in fields(LayoutNode))).alias("branch")
    sorted_nodes = sort_array(collect_list(struct("place", node_struct)))[
        "branch"
    ].alias("branches")
    layouts = (
        lookup(layout_nodes, style_tree, "node", "inner")
        .groupBy("layout")
        .agg(sorted_nodes)
    )
    keep_mask = make_arrow_udf(prune_batch, "array<boolean>")("branches")
    return layouts.select("layout", keep_mask.alias("kept"))


class _SitePage(PageTree):
    """A parsed page with a key for each node in its site's style tree."""

    def __init__(self, site_key: int, html: str):
        super().__init__(html)
        self.keys, self.kinds = [site_key], [site_key]
        for node in self.nodes[1:]:
            self.keys.append(_hash((self.keys[node.parent], node.label, node.ordinal)))
            if node.label in _GENERIC_TAGS:
                self.kinds.append(
                    _hash((self.keys[node.parent], node.label, node.has_headline))
                )
            else:
                self.kinds.append(_hash((self.kinds[node.parent], node.label)))
        node_attrs = [(int(node.role), node.has_headline) for node in self.nodes]
        self.layout = _hash((self.keys, node_attrs))

    def outline(self) -> dict:
        """Return the page's structure and hashed text features, without the text itself.

        ``wording`` is a content hash shared by duplicates that differ only in boilerplate.
        """
        features: dict[int, dict[int, int]] = defaultdict(lambda: defaultdict(int))
        for node_index, text in self.blocks:
            data = text.encode()
            if (
                len(without_digits := data.translate(None, b"0123456789"))
                >= _TEMPLATE_BYTES
            ):
                data = without_digits
            features[node_index][xxh3_64_intdigest(data) >> 1] += len(text)

        rows = []
        content_hashes = []
        boilerplate_indices = set()
        for node_index, (node, key, kind) in enumerate(
            zip(self.nodes, self.keys, self.kinds)
        ):
            node_features = features[node_index]
            structure = key, kind, node.parent, int(node.role), node.has_headline
            sizes = sum(node_features.values()), node.link_size
            rows.append(
                (*structure, *sizes, _hash(node.style), list(node_features.items()))
            )
            if node.role >= Role.SUSPECT or node.parent in boilerplate_indices:
                boilerplate_indices.add(node_index)
            else:
                content_hashes += node_features
        return {
            "layout": self.layout,
            "wording": _hash(content_hashes or rows),
            "nodes": rows,
        }


def _read(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[_SitePage]]]:
    for batch in batches:
        for row_slice in iter_text_slices(batch["html"]):
            rows = batch[row_slice]
            yield rows, list(
                map(_SitePage, rows["site"].to_pylist(), rows["html"].to_pylist())
            )


def _extract_outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, pages in _read(batches):
        yield pa.RecordBatch.from_pylist(
            [page.outline() for page in pages], _OUTLINE_SCHEMA
        )


def _extract_text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, pages in _read(batches):
        yield pa.record_batch(
            {
                "page_id": rows["page_id"],
                "url": rows["url"],
                "layout": [page.layout for page in pages],
                "blocks": pa.array([page.blocks for page in pages], _BLOCKS_TYPE),
            }
        )


def _hash(value: object) -> int:
    return xxh3_64_intdigest(repr(value).encode()) >> 1
