"""Connected components of an undirected graph, as an edge table or a small matrix."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every vertex of ``links(a, b)``; a component is named after its smallest id.

    Each round hangs every vertex's larger neighbours, then its smaller ones, under the
    smallest neighbour. Paths shorten by a constant factor, so few rounds are needed. A
    round's edges are checkpointed to the shared folder.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while before != (state := _state(edges)):
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _hang(both).where("v > a").select(F.col("v").alias("a"), "b")
        edges = _hang(larger).select(F.col("v").alias("a"), "b").unionByName(_hang(larger).select("a", "b")).where("a <> b").distinct().checkpoint()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )


def _hang(edges: DataFrame) -> DataFrame:
    """Every edge's far end ``v`` with ``b``, the smallest id among its near end ``a`` and neighbours."""
    lowest = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("lowest"))
    return edges.withColumnRenamed("b", "v").join(lowest, "a").withColumnRenamed("lowest", "b")


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def link_labels(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix the first row of its component."""
    labels = np.arange(len(linked))
    while True:
        lowest = np.minimum(labels, np.where(linked, labels, len(linked)).min(axis=1))
        lowest = lowest[lowest]
        if (lowest == labels).all():
            return labels
        labels = lowest
