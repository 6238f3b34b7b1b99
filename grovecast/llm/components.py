"""Distributed connected components over an edge list.

Each task first contracts its local components into stars. Components that span partitions are
then merged using the alternating large-star and small-star steps of Kiveris et al., "Connected
components in MapReduce and beyond" (2014).
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grovecast.operators.skew import lookup_join
from grovecast.storage import store

EDGES_PER_TASK = 500_000


def _contract_local_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit an edge from each non-root node to the minimum node of its partition-local component."""
    if not (batches := list(batches)):
        return
    edges = pa.Table.from_batches(batches)
    node_ids = pc.unique(
        pa.chunked_array(edges["node"].chunks + edges["root"].chunks)
    ).sort()
    src, dst = (
        pc.index_in(edges[col_name], node_ids).to_numpy()
        for col_name in ("node", "root")
    )
    roots = np.arange(len(node_ids))
    while (roots[src] != roots[dst]).any():
        endpoint_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    leaves = np.flatnonzero(roots != np.arange(len(node_ids)))
    yield pa.record_batch(
        {"node": node_ids.take(leaves), "root": node_ids.take(roots[leaves])}
    )


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("root").alias("node"), F.col("node").alias("root"))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.least(F.min("root"), "node").alias("least")
    )
    return lookup_join(
        edges, store(min_neighbours, "least-neighbours"), ["node"], "inner"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    adjacency = _with_min_neighbour(edges.unionByName(_reverse_edges(edges)))
    return (
        adjacency.filter(F.col("root") > F.col("node"))
        .select("root", "least")
        .toDF("node", "root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    new_edges = _with_min_neighbour(edges).select(
        F.explode(F.array("node", "root")), "least"
    )
    return new_edges.toDF("node", "root").filter(F.col("node") != F.col("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select("node", F.lit(True).alias("is_leaf")).unionByName(
        edges.select(F.col("root").alias("node"), F.lit(False).alias("is_leaf"))
    )
    is_inner = F.max("is_leaf") & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_inner.alias("is_inner"))
        .filter("is_inner")
        .isEmpty()
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node in its connected component.

    ``edges`` must have two non-null columns of the same orderable type. Each task holds about
    ``edges_per_task`` edges. Every iteration is materialized, so losing an executor only requires
    rerunning its tasks.
    """
    id_cols = edges.columns
    oriented = edges.select(
        F.greatest(*id_cols).alias("node"), F.least(*id_cols).alias("root")
    )
    edges = store(oriented.filter(F.col("node") != F.col("root")).distinct(), "links")
    n_tasks = max(math.ceil(edges.count() / edges_per_task), 1)
    partitioned = edges.repartition(n_tasks)
    edges = store(
        partitioned.mapInArrow(_contract_local_components, edges.schema), "links"
    )
    while n_tasks > 1 and not _is_star_forest(edges):
        edges = store(_large_star(edges).distinct(), "links")
        edges = store(_small_star(edges).distinct(), "links")
    return edges
