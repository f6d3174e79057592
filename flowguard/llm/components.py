"""Compute the connected components of a document graph."""

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from flowguard.llm.chunks import Chunks, Columns, map_partitions
from flowguard.llm.corpus import MaterializeFn
from flowguard.operators.lookup import salted_join

EDGES_PER_TASK = 1_000_000
EDGE_SCHEMA = "doc_id bigint, component_id bigint"


def _contract_edges(chunks: Chunks) -> Iterator[Columns]:
    """Replace a partition's edges with one from each document to its smallest reachable ID."""
    edges = [
        np.stack([column.to_numpy() for column in chunk.columns]) for chunk in chunks
    ]
    if not edges:
        return
    doc_ids, endpoints = np.unique(np.concatenate(edges, axis=1), return_inverse=True)
    roots = np.arange(len(doc_ids))
    while (
        (endpoint_roots := roots[endpoints.reshape(2, -1)])[0] != endpoint_roots[1]
    ).any():
        np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    is_child = roots != np.arange(len(doc_ids))
    yield doc_ids[is_child], doc_ids[roots[is_child]]


def _hook_and_shortcut(edges_df: DataFrame) -> DataFrame:
    """Hook each document's other parents onto its smallest parent, then apply pointer jumping."""
    min_parents_df = edges_df.groupBy("doc_id").agg(
        F.min("component_id").alias("least")
    )
    hooked_df = edges_df.join(min_parents_df, "doc_id").filter("component_id != least")
    grandparents_df = min_parents_df.selectExpr("doc_id AS least", "least AS above")
    shortcut_df = salted_join(
        min_parents_df, grandparents_df, "least", by="doc_id", how="left"
    )
    return shortcut_df.selectExpr(
        "doc_id", "coalesce(above, least) AS component_id"
    ).union(hooked_df.select("component_id", "least").distinct())


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every document has at most one parent and every parent is a root."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, doc_id, 1, component_id, 0) AS (doc_id, is_child)"
    )
    degrees_df = endpoints_df.groupBy("doc_id").agg(
        F.sum("is_child").alias("parents"), count("*").alias("n")
    )
    return degrees_df.filter("parents > 0 AND n > 1").isEmpty()


def connected_components(
    edges_df: DataFrame,
    materialize: MaterializeFn,
    links_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for each document connected to a smaller ID.

    ``edges_df`` has two ID columns. Each task contracts its partition's edges, and joins then
    shorten the paths across partitions. Each step is checkpointed with ``materialize``.
    """
    while True:
        edges_df = materialize(edges_df)
        num_partitions = max(1, math.ceil(edges_df.count() / links_per_task))
        contracted_df = materialize(
            map_partitions(
                edges_df.repartition(num_partitions), _contract_edges, EDGE_SCHEMA
            )
        )
        if num_partitions == 1 or _has_converged(contracted_df):
            return contracted_df
        edges_df = _hook_and_shortcut(contracted_df)
