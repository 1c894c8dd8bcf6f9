"""Group near duplicates into connected components without materialising all pairs in a group."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from starloom.operators.components import connected_components
from starloom.operators.joins import lookup
from starloom.sources.scratch import Scratch


def spanning_forest_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce an (n, 2) edge array to at most one edge per node, preserving connectivity."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    root = np.arange(len(nodes))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(root, np.maximum(*endpoints.T), np.minimum(*endpoints.T))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        endpoints = root[endpoints]
    return np.column_stack([nodes, nodes[root]])[root != np.arange(len(nodes))]


def with_component_root(df: DataFrame, edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Add ``root``, the smallest node reachable from ``node`` via the two-column ``edges``."""
    joined = lookup(df, connected_components(edges, scratch), "node")
    return joined.withColumn("root", coalesce("component", "node")).drop("component")


def with_component_id(
    df: DataFrame, id_col: str, edges: DataFrame, scratch: Scratch
) -> DataFrame:
    """Add ``component_id``, the minimum of ``id_col`` within each row's connected component."""
    with_roots = with_component_root(df, edges, scratch)
    component_ids = with_roots.groupBy("root").agg(F.min(id_col).alias("component_id"))
    return lookup(with_roots, component_ids, "root", "inner").drop("root")
