"""Distributed connected components for graphs that need not fit on a single machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfeed.llm.corpus import stored

_EDGES_AT_ONCE = 1 << 20


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the lowest id in its component.

    Roots themselves get no row. Each task contracts its edges into stars centered on the lowest
    nodes. Until the stars converge, a pointer-jumping join halves the chains between them, and
    edges are repartitioned by their higher endpoint to colocate a node's different roots. No task
    ever needs to hold all of a large star.
    """
    stars = stored(_contract_partitions(edges.toDF("node", "root")))
    while not _has_converged(stars):
        parents = stars.groupBy("node").agg(F.min("root")).toDF("root", "further")
        compressed = stars.join(stored(parents), "root", "left").select(
            "node", F.coalesce("further", "root").alias("root")
        )
        stars = stored(
            _contract_partitions(
                compressed.repartition("node").sortWithinPartitions("node")
            )
        )
    return stars


def _has_converged(stars: DataFrame) -> bool:
    """Return whether no node has multiple roots and no root has a parent."""
    endpoints = stars.select(
        F.posexplode(F.array("root", "node")).alias("is_leaf", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("is_leaf").alias("is_leaf"), F.count("*").alias("edges")
    )
    return degrees.filter("is_leaf = 1 AND edges > 1").count() == 0


def _contract_partitions(edges: DataFrame) -> DataFrame:
    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, num_edges = [], 0
        for batch in batches:
            buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
            num_edges += len(batch)
            if num_edges >= _EDGES_AT_ONCE:
                # The highest node may have more edges in later batches, so keep its edge buffered.
                stars = _contract_to_stars(np.hstack(buffer))
                yield pa.record_batch(list(stars[:, :-1]), ["node", "root"])
                buffer, num_edges = [stars[:, -1:]], 0
        if buffer:
            yield pa.record_batch(
                list(_contract_to_stars(np.hstack(buffer))), ["node", "root"]
            )

    return edges.mapInArrow(contract, "node long, root long")


def _contract_to_stars(edges: np.ndarray) -> np.ndarray:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        endpoint_roots = roots[endpoints]
        np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    is_leaf = roots != np.arange(len(nodes))
    return np.stack([nodes[is_leaf], nodes[roots[is_leaf]]])
