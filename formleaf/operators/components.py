"""Connected components for graphs with long paths and high-degree nodes.

Each pass applies the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014), so the number of passes is roughly logarithmic in the path length.
Two optimizations speed this up: each task first runs union-find on its own partition, and
components that have converged to a single star are removed from the working set.
"""

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formleaf.operators.skew import skew_safe_join
from formleaf.sources import filesystem
from formleaf.workspace import pin, relay

EDGES_PER_TASK = 500_000


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find on one partition, linking each node to the smallest node in its component."""
    parents: dict[tuple, tuple] = {}

    def find_root(node: tuple) -> tuple:
        while (parent := parents.get(node)) is not None:
            parents[node] = parents.get(parent, parent)
            node = parents[node]
        return node

    schema = None
    for batch in batches:
        schema = batch.schema
        for *scope, node, hub in zip(*[column.to_pylist() for column in batch.columns]):
            min_root, max_root = sorted(
                (find_root((*scope, node)), find_root((*scope, hub)))
            )
            if min_root != max_root:
                parents[max_root] = min_root
    if parents:
        star_edges = [(*node, find_root(node)[-1]) for node in list(parents)]
        yield pa.record_batch(
            [list(column) for column in zip(*star_edges)], schema=schema
        )


def _symmetrize_edges(links: DataFrame, scope: list[str]) -> DataFrame:
    endpoints = F.stack(F.lit(2), "node", "hub", "hub", "node")
    return links.select(*scope, endpoints.alias("at", "other"))


def _apply_large_small_star(links: DataFrame, scope: list[str]) -> DataFrame:
    """Link each node's larger neighbours, then its smaller ones, to its neighbourhood minimum."""
    symmetric_edges = _symmetrize_edges(links, scope)
    min_neighbours = symmetric_edges.groupBy(*scope, "at").agg(
        F.least(F.min("other"), "at").alias("hub")
    )
    large_star = skew_safe_join(
        symmetric_edges.where("other > at"), min_neighbours, [*scope, "at"]
    )
    links = large_star.select(*scope, F.col("other").alias("node"), "hub").distinct()

    min_neighbours = links.groupBy(*scope, "node").agg(F.min("hub").alias("low"))
    relinked_node = F.when(F.col("hub") == F.col("low"), F.col("node")).otherwise(
        F.col("hub")
    )
    small_star = skew_safe_join(links, min_neighbours, [*scope, "node"])
    return small_star.select(
        *scope, relinked_node.alias("node"), F.col("low").alias("hub")
    )


def _find_unconverged_hubs(links: DataFrame, scope: list[str]) -> DataFrame:
    """Return the hubs of overlapping stars, where some node has both a hub and a second edge."""
    symmetric_edges = _symmetrize_edges(links, scope)
    shared_nodes = (
        symmetric_edges.groupBy(*scope, "at")
        .agg(
            F.count("*").alias("degree"),
            F.bool_or(F.col("other") < F.col("at")).alias("has_hub"),
        )
        .where("has_hub AND degree > 1")
    )
    incident_edges = skew_safe_join(
        symmetric_edges, shared_nodes, [*scope, "at"], "left_semi"
    )
    return incident_edges.select(*scope, F.least("at", "other").alias("hub")).distinct()


def _run_contraction_pass(links: DataFrame, scope: list[str], tasks: int) -> DataFrame:
    """Run one contraction pass and flag the edges that have not converged as ``unsettled``."""
    star_edges = links.repartition(tasks, "node", "hub").mapInArrow(
        _find_local_components, links.schema
    )
    star_edges = pin(_apply_large_small_star(pin(star_edges), scope).distinct())
    unconverged_hubs = _find_unconverged_hubs(star_edges, scope).withColumn(
        "unsettled", F.lit(True)
    )
    return skew_safe_join(star_edges, unconverged_hubs, [*scope, "hub"], "left")


def connected_components(
    links: DataFrame, scope: Sequence[str] = (), edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label every ``node`` that has an edge with its ``component``, the smallest reachable node.

    ``links`` is an edge list with the non-null columns ``one`` and ``other``. Each distinct value
    of the ``scope`` columns is a separate graph. Direction, duplicate edges and self-loops are
    ignored. Each task holds at most roughly ``edges_per_task`` edges.
    """
    scope = list(scope)
    oriented_edges = links.where(F.col("one") != F.col("other")).select(
        *scope,
        F.greatest("one", "other").alias("node"),
        F.least("one", "other").alias("hub"),
    )
    with relay() as run_step:
        active_edges = run_step(oriented_edges.distinct)
        converged = filesystem.create_empty_df(links.sparkSession, active_edges.schema)
        while (edge_count := active_edges.count()) > edges_per_task:
            flagged = run_step(
                _run_contraction_pass,
                active_edges,
                scope,
                math.ceil(edge_count / edges_per_task),
            )
            newly_converged = flagged.where(F.isnull("unsettled")).drop("unsettled")
            converged = converged.unionByName(pin(newly_converged))
            active_edges = flagged.where("unsettled").drop("unsettled")
        if edge_count:
            remaining = active_edges.coalesce(1).mapInArrow(
                _find_local_components, active_edges.schema
            )
            converged = converged.unionByName(pin(remaining))
    hubs = converged.select(*scope, F.col("hub").alias("node"), "hub").distinct()
    return converged.unionByName(hubs).withColumnRenamed("hub", "component")
