"""Connected components of a graph given as an edge list.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014), which converge in few iterations even for long chains. Between iterations each task
also contracts its local edges in chunks, similar to a partial aggregation.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, greatest, least

from jobtally.operators.rows import with_group_aggregates
from jobtally.storage.folders import materialize


def find_connected_components(
    edge_list: DataFrame, chunk_size: int = 500_000
) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its component. Roots themselves get no row.

    ``edge_list`` must have two columns of the same type. No task holds more than ``chunk_size`` edges in memory.
    """
    endpoint_columns = edge_list.columns
    edges = edge_list.select(
        greatest(*endpoint_columns).alias("node"),
        least(*endpoint_columns).alias("root"),
    ).filter("node != root")
    while True:
        rebalanced = edges.hint("rebalance", "root")
        edges = materialize(
            rebalanced.mapInArrow(
                partial(_contract_edge_chunks, chunk_size), edges.schema
            )
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(materialize(_large_star(edges)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, points)")
    node_flags = endpoints.groupBy("id").agg(
        (bool_or("points") & (count("*") > 1)).alias("tangled")
    )
    return node_flags.filter("tangled").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    symmetric_edges = edges.selectExpr(
        "stack(2, node, root, root, node) AS (centre, neighbour)"
    )
    return (
        with_group_aggregates(
            symmetric_edges, "centre", "neighbour", lowest=(F.min, "neighbour")
        )
        .filter("neighbour > centre")
        .selectExpr("neighbour AS node", "least(centre, lowest) AS root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    with_min_root = with_group_aggregates(
        edges.distinct(), "node", "root", lowest=(F.min, "root")
    )
    return with_min_root.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _contract_edge_chunks(
    chunk_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        for offset in range(0, batch.num_rows, chunk_size):
            batch_slice = batch.slice(offset, chunk_size)
            if buffered_rows + batch_slice.num_rows > chunk_size:
                yield _contract_edges(pa.concat_batches(buffer))
                buffer, buffered_rows = [], 0
            buffer.append(batch_slice)
            buffered_rows += batch_slice.num_rows
    if buffer:
        yield _contract_edges(pa.concat_batches(buffer))


def _contract_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Replace a batch of edges with a star forest that has the same connected components."""
    node_ids = pa.concat_arrays(edges.columns).unique().sort()
    src, dst = (pc.index_in(column, node_ids).to_numpy() for column in edges.columns)
    parent = np.arange(len(node_ids))
    while (parent[src] != parent[dst]).any():
        np.minimum.at(
            parent,
            np.maximum(parent[src], parent[dst]),
            np.minimum(parent[src], parent[dst]),
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]
    non_roots = np.flatnonzero(parent != np.arange(len(node_ids)))
    return pa.record_batch(
        [node_ids.take(non_roots), node_ids.take(parent[non_roots])],
        schema=edges.schema,
    )
