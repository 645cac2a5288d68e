"""Search states, single search steps, whole searches and their reports.

A search state is a ``vertex, distance`` table in which a vertex may repeat.
Distances are hop counts from the nearest seed; reported distances saturate at
``cap`` (100 by default), which caps the report and never the search.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hubgraph.operators.degree import hubs as top_hubs
from hubgraph.operators.reach_masks import keyed_search
from hubgraph.operators.search import DEFAULT_CAP, frontier_search
from hubgraph.session import RunFolder, scratch_dir


def _capped(distance, cap: int | None):
    return distance if cap is None else F.least(distance, F.lit(cap))


def seed_distances(vertices: DataFrame) -> DataFrame:
    """The first search state: each distinct non-null vertex at distance 0."""
    return (
        vertices.where(F.col("vertex").isNotNull())
        .select(F.col("vertex").cast("bigint").alias("vertex"))
        .distinct()
        .withColumn("distance", F.lit(0).cast("int"))
    )


def expand_neighbors(edges: DataFrame, state: DataFrame, round_no: int) -> DataFrame:
    """One ``(dst, round_no)`` row per edge whose source is in ``state``.

    A semi-join: a source that repeats in the state still emits each edge once.
    """
    sources = state.where(F.col("vertex").isNotNull()).select(F.col("vertex").alias("src"))
    return edges.join(sources, "src", "left_semi").select(
        F.col("dst").alias("vertex"), F.lit(round_no).cast("int").alias("distance")
    )


def count_unreached_sources(edges: DataFrame, state: DataFrame) -> DataFrame:
    """One row: the number of distinct sources absent from ``state``."""
    reached = state.where(F.col("vertex").isNotNull()).select(F.col("vertex").alias("src"))
    return (
        edges.select("src")
        .join(reached, "src", "left_anti")
        .agg(F.count_distinct("src").alias("unreached_sources"))
    )


def min_distance(state: DataFrame, cap: int | None = DEFAULT_CAP, keys: Sequence[str] = ()) -> DataFrame:
    """One row per vertex (per key): its smallest distance, saturating at ``cap``."""
    clean = state.where(F.col("vertex").isNotNull() & F.col("distance").isNotNull())
    return clean.groupBy(*keys, "vertex").agg(
        _capped(F.min("distance"), cap).cast("int").alias("distance")
    )


def bfs_step(edges: DataFrame, state: DataFrame, round_no: int, cap: int | None = DEFAULT_CAP) -> DataFrame:
    """Grow a search by one hop, as a multiset.

    Every known vertex at its best (capped) distance, plus one candidate row per
    edge leaving the state, at the round number.
    """
    return min_distance(state, cap).unionByName(expand_neighbors(edges, state, round_no))


def multi_source_bfs(edges: DataFrame, seeds: DataFrame, cap: int | None = DEFAULT_CAP) -> DataFrame:
    """Hops from the nearest seed for every reachable vertex, seeds at 0.

    Unreachable vertices have no row; ``cap=None`` reports true distances.
    """
    found = frontier_search(edges, seeds)
    return found.select("vertex", _capped(F.col("distance"), cap).cast("int").alias("distance"))


def hub_bfs(edges: DataFrame, k: int = 20, cap: int | None = DEFAULT_CAP) -> DataFrame:
    """Distance from the nearest of the ``k`` highest out-degree vertices."""
    return multi_source_bfs(edges, top_hubs(edges, k).select("vertex"), cap)


def keyed_bfs(edges: DataFrame, seeds: DataFrame, key: str, cap: int | None = DEFAULT_CAP) -> DataFrame:
    """A separate nearest-seed search per key of ``seeds``, all over the same edges."""
    found = keyed_search(edges, seeds, key)
    return found.select(key, "vertex", _capped(F.col("distance"), cap).cast("int").alias("distance"))


def routes(edges: DataFrame, distances: DataFrame) -> DataFrame:
    """``vertex, previous, distance``: the vertex before each one on a shortest route from a seed.

    ``distances`` must be uncapped. Of several such vertices the smallest is taken; seeds have none.
    """
    ends = distances.select(F.col("vertex").alias("dst"), F.col("distance").alias("_end"))
    starts = distances.select(F.col("vertex").alias("src"), (F.col("distance") + 1).alias("_end"))
    before = edges.join(starts, "src").join(ends, ["dst", "_end"]).groupBy(F.col("dst").alias("vertex")).agg(F.min("src").alias("previous"))
    return distances.join(before, "vertex", "left").select("vertex", "previous", "distance")


def nearest_seed(edges: DataFrame, seeds: DataFrame, label: str = "seed") -> DataFrame:
    """``vertex, <label>, distance``: the nearest seed (smallest id on ties), uncapped."""
    labelled = seeds.select("vertex", F.col("vertex").alias(label))
    return frontier_search(edges, labelled, label=label)


def reached_by_one(edges: DataFrame, seeds: DataFrame, label: str = "seed") -> DataFrame:
    """``vertex, <label>``: the vertices that could not be reached without one certain seed, and that seed.

    The last seed on a route reaches the vertex past no other seed, so edges into seeds don't
    count. Each vertex is labelled with one seed that reaches it. Where an edge joins two labels, two seeds
    reach its end and all that lies beyond. What is left has one seed only.
    """
    run = RunFolder(edges.sparkSession, scratch_dir(edges.sparkSession, "reached-by-one"))
    onward = edges.join(F.broadcast(seeds.select(F.col("vertex").alias("dst"))), "dst", "left_anti").select("src", "dst")
    labels = run.write(nearest_seed(onward, seeds, label).select("vertex", label), "labels")
    starts = labels.select(F.col("vertex").alias("src"), F.col(label).alias("_from"))
    ends = labels.select(F.col("vertex").alias("dst"), F.col(label).alias("_to"))
    mixed = onward.join(starts, "src").join(ends, "dst").where("_from <> _to").select(F.col("dst").alias("vertex")).distinct()
    mixed = run.write(mixed, "mixed")
    beyond = onward.join(mixed.withColumnRenamed("vertex", "dst"), "dst", "left_anti")
    return labels.join(frontier_search(beyond, mixed).select("vertex"), "vertex", "left_anti")


def bfs_progress_from(
    edges: DataFrame, distances: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Sources still unreached as each round starts, up to the round the search stops.

    ``distances`` must be uncapped. With c(r) the sources not within r - 1 hops
    of a seed (c(0) = 0), the series runs to the first r >= 1 with c(r) = 0 or
    c(r) = c(r - 1), the rule by which the round loop ends. Only per-distance
    counts are windowed, so the window tables are as long as the search is deep.
    """
    keys = list(keys)
    sources = edges.select(*keys, F.col("src").alias("vertex")).distinct()
    hop = sources.join(distances.select(*keys, "vertex", "distance"), [*keys, "vertex"], "left")
    per_hop = hop.where(F.col("distance").isNotNull()).groupBy(*keys, "distance").agg(
        F.count(F.lit(1)).alias("_n")
    )
    # The count only changes one round after a source's distance, so the
    # deepest source bounds the series: it stops two rounds after it at most.
    grid = hop.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_sources"), F.max("distance").alias("_depth")
    ).select(
        *keys,
        "_sources",
        F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_depth"), F.lit(0)) + 2)).alias("distance"),
    )
    w = Window.partitionBy(*keys).orderBy("distance")
    series = (
        grid.join(per_hop, [*keys, "distance"], "left")
        .withColumn("_within", F.sum(F.coalesce(F.col("_n"), F.lit(0))).over(w))
        # c(r) for r = distance + 1: sources not within r - 1 = distance hops.
        .select(
            *keys,
            (F.col("distance") + 1).cast("int").alias("round_no"),
            (F.col("_sources") - F.col("_within")).alias("unreached_sources"),
        )
    )
    by_round = Window.partitionBy(*keys).orderBy("round_no")
    prev = F.coalesce(F.lag("unreached_sources").over(by_round), F.lit(0))
    stop = (F.col("unreached_sources") == 0) | (F.col("unreached_sources") == prev)
    return (
        series.withColumn("_stop", stop)
        .withColumn(
            "_last",
            F.min(F.when(F.col("_stop"), F.col("round_no"))).over(Window.partitionBy(*keys)),
        )
        .where(F.col("round_no") <= F.col("_last"))
        .select(*keys, "round_no", F.col("unreached_sources").cast("bigint"))
    )


def bfs_progress(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """``round_no, unreached_sources`` of a search from ``seeds`` (see ``bfs_progress_from``)."""
    return bfs_progress_from(edges, frontier_search(edges, seeds))


def last_round(progress: DataFrame) -> int:
    """The round at which a progress series stops; one aggregated value."""
    row = progress.agg(F.max("round_no").alias("r")).first()
    return int(row["r"] or 0)


def round_states(edges: DataFrame, distances: DataFrame, rounds: int, cap: int = DEFAULT_CAP) -> DataFrame:
    """Every round's raw search state, as the round loop holds it, for rounds 0..``rounds``.

    ``distances`` are uncapped hop counts. State 0 is the seeds at 0. State r
    (r >= 1) holds each vertex within r - 1 hops at min(hops, cap), plus one row
    ``(dst, r)`` for every edge, repeats kept, whose source lies within r - 1
    hops. Rows are generated from the final distances with no per-round job: a
    vertex or edge first usable in round h + 1 appears in every round from there
    to the last.
    """

    def later_rounds(h):
        return F.explode(
            F.when(h + 1 <= F.lit(rounds), F.sequence(h + 1, F.lit(rounds)))
        ).alias("round_no")

    seeds = distances.where(F.col("distance") == 0).select(
        F.lit(0).alias("round_no"), "vertex", F.lit(0).alias("distance")
    )
    known = distances.select(
        later_rounds(F.col("distance")),
        "vertex",
        F.least(F.col("distance"), F.lit(cap)).alias("distance"),
    )
    leaving = (
        edges.join(distances.select(F.col("vertex").alias("src"), F.col("distance").alias("_h")), "src")
        .select(later_rounds(F.col("_h")), "dst")
        .select("round_no", F.col("dst").alias("vertex"), F.col("round_no").alias("distance"))
    )
    return seeds.unionByName(known).unionByName(leaving).select(
        F.col("round_no").cast("int"), "vertex", F.col("distance").cast("int")
    )
