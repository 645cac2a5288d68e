"""Connected components of many undirected graphs at once.

Every edge starts as a link from its larger to its smaller end. In turns, the larger
neighbours of each vertex, then it and its smaller ones, are linked to the smallest of them instead. Links
shorten by a constant factor each time, so that even long chains take few rounds, and in the end every vertex
is linked to the smallest one of its component.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubgraph.session import RunFolder, scratch_dir


def connected_components(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``keys..., vertex, component`` for every vertex of ``edges`` (``keys..., src, dst``).

    A component is named after its smallest vertex; edges count in both directions.
    """
    spark, keys = edges.sparkSession, list(keys)
    run = RunFolder(spark, scratch_dir(spark, "components"))
    ends = edges.select(*keys, F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")).dropna().distinct()
    alone = run.write(ends, "links/0")
    links, last, turn = alone.where("high <> low"), None, 0
    while last != (now := _summary(links)):
        last, turn = now, turn + 1
        links = run.write(_to_lowest(_to_lowest(links, keys, larger=True), keys, larger=False), f"links/{turn}")
    members = links.select(*keys, F.col("high").alias("vertex"), F.col("low").alias("component"))
    tops = links.select(*keys, F.col("low").alias("vertex"), F.col("low").alias("component"))
    loops = alone.where("high = low").select(*keys, F.col("low").alias("vertex"), F.col("low").alias("component"))
    # A vertex with only a loop of its own is in no link.
    return members.unionByName(tops).unionByName(loops).groupBy(*keys, "vertex").agg(F.min("component").alias("component"))


def _to_lowest(links: DataFrame, keys: list[str], larger: bool) -> DataFrame:
    """Link each vertex's larger neighbours, or itself and its smaller ones, to the smallest of all."""
    up = links.select(*keys, F.col("low").alias("vertex"), F.col("high").alias("other"))
    down = links.select(*keys, F.col("high").alias("vertex"), F.col("low").alias("other"))
    near = up.unionByName(down) if larger else down
    lowest = near.groupBy(*keys, "vertex").agg(F.min("other").alias("_other")).select(*keys, "vertex", F.least("_other", "vertex").alias("low"))
    if larger:
        moved = up.join(lowest, [*keys, "vertex"]).select(*keys, F.col("other").alias("high"), "low")
    else:
        moved = down.join(lowest, [*keys, "vertex"]).select(*keys, F.col("other").alias("high"), "low")
        moved = moved.unionByName(lowest.select(*keys, F.col("vertex").alias("high"), "low"))
    return moved.where("high <> low").distinct()


def _summary(links: DataFrame) -> tuple:
    """A count and a sum of hashes, equal from one round to the next once nothing moves."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64(*links.columns).cast("decimal(38,0)"))).first())
