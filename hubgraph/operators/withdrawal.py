"""A faulty load batch taken back out of saved out-degrees and hub distances.

Out-degrees fall by what the batch added, and the hubs are ranked anew. Most distances stay
as they are, so only these are worked on:

* A vertex that some other edge still ties to its distance keeps it. One without such an edge is
  loose, and so is a hub that is none any more.
* Vertices behind a loose one are loose too if no other vertex ties them. They are followed for a few rounds.
* Further away, every other vertex hangs on one vertex before it, on a sound one if it can. What hangs on a loose
  vertex, directly or further down, forms the branches that fell off.
* The distances of all these are searched again from the vertices around them, and the rest keeps its own.
* Vertices that became hubs start at 0, and the distances behind them fall from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubgraph.operators.degree import out_degree, top_k_vertices
from hubgraph.operators.incremental import VersionedTable, lower_distances
from hubgraph.operators.search import frontier_search
from hubgraph.operators.tree_routes import finish_search
from hubgraph.session import RunFolder, scratch_dir
from hubgraph.sources.tables import arc_edges

SUMMARY_SCHEMA = "vertex bigint, out_degree bigint, distance int"

#: Rounds in which loose vertices are followed hop by hop, before long branches are taken off as a whole.
LOOSENING_ROUNDS = 5


def _hubs(degrees: DataFrame, k: int) -> DataFrame:
    return top_k_vertices(degrees.where("out_degree > 0"), k).select("vertex")


def vertex_summary(edges: DataFrame, k: int = 20) -> DataFrame:
    """``vertex, out_degree, distance`` of every vertex: 0 without out-edges, null where no hub reaches, uncapped."""
    degrees = out_degree(edges)
    ends = edges.select(F.col("dst").alias("vertex"), F.lit(0).cast("bigint").alias("out_degree"))
    every = degrees.unionByName(ends).groupBy("vertex").agg(F.max("out_degree").alias("out_degree"))
    return every.join(frontier_search(edges, _hubs(degrees, k)), "vertex", "left").select("vertex", "out_degree", "distance")


def _lower_degrees(run: RunFolder, saved: DataFrame, gone: DataFrame, left: DataFrame) -> DataFrame:
    """The saved rows with the out-degrees of the edges ``left``, without vertices that only ``gone`` named."""
    named = out_degree(gone).unionByName(gone.select(F.col("dst").alias("vertex"), F.lit(0).cast("bigint").alias("out_degree")))
    lost = run.write(named.groupBy("vertex").agg(F.sum("out_degree").alias("_lost")), "lost-degrees")
    lowered = saved.join(lost, "vertex", "left").withColumn("out_degree", F.col("out_degree") - F.coalesce("_lost", F.lit(0)))
    doubtful = F.col("_lost").isNotNull() & (F.col("out_degree") == 0)
    asked = run.write(lowered.where(doubtful).drop("_lost"), "without-out-edges")
    still_named = asked.join(left.select(F.col("dst").alias("vertex")), "vertex", "left_semi")
    return run.write(lowered.where(~doubtful).drop("_lost").unionByName(still_named), "degrees")


def _fallen(run: RunFolder, saved: DataFrame, gone: DataFrame, left: DataFrame, lost_hubs: DataFrame) -> DataFrame | None:
    """The vertices whose saved distance may not hold over the edges ``left``; None if all hold.

    Small tables are written before they meet a large one. Spark then sends them there.
    """
    above = saved.select(F.col("vertex").alias("src"), (F.col("distance") + 1).alias("distance"))

    def behind(edges: DataFrame, before: DataFrame) -> DataFrame:
        return edges.join(before, "src").select(F.col("dst").alias("vertex"), "distance")

    fallen = newest = run.write(lost_hubs.withColumn("distance", F.lit(0)), "loose/0")
    for turn in range(1, LOOSENING_ROUNDS + 1):
        ends = behind(left, newest.select(F.col("vertex").alias("src"), (F.col("distance") + 1).alias("distance")))
        if turn == 1:
            ends = ends.unionByName(behind(gone, above))
        ends = run.write(ends.distinct(), f"ends/{turn}")
        suspects = run.write(ends.join(saved, ["vertex", "distance"]).join(fallen, "vertex", "left_anti"), f"suspects/{turn}")
        into = run.write(left.join(suspects.withColumnRenamed("vertex", "dst"), "dst").distinct(), f"into-suspects/{turn}")
        tied = into.join(above, ["src", "distance"]).join(fallen.select(F.col("vertex").alias("src")), "src", "left_anti")
        newest = run.write(suspects.join(tied.select(F.col("dst").alias("vertex")), "vertex", "left_anti"), f"loose/{turn}")
        fallen = run.read_all([f"loose/{i}" for i in range(turn + 1)], newest.schema)
        if newest.isEmpty():
            return None if fallen.isEmpty() else fallen.select("vertex")
    # What else falls is further away than the last ones, so only vertices there are looked at.
    least = newest.agg(F.min("distance")).first()[0]
    marks = fallen.select("vertex", F.lit(True).alias("loose"))
    marked = run.write(saved.where(F.col("distance") >= least).join(marks, "vertex", "left").fillna(False, "loose"), "marked")
    ends = marked.where(~F.col("loose") & (F.col("distance") > least)).select(F.col("vertex").alias("dst"), "distance")
    into = run.write(left.join(ends, "dst").distinct(), "into-marked")
    tops = marked.select(F.col("vertex").alias("src"), (F.col("distance") + 1).alias("distance"), "loose")
    hangs = into.join(tops, ["src", "distance"]).groupBy("dst").agg(F.min(F.struct("loose", "src")).alias("on"))
    return run.write(frontier_search(run.write(hangs.select("on.src", "dst"), "hangs"), fallen).select("vertex"), "fallen")


def distances_without(saved: DataFrame, gone: DataFrame, left: DataFrame, hubs: DataFrame) -> DataFrame:
    """Hops from the nearest of ``hubs`` over the edges ``left``, uncapped, mended from saved ones.

    ``saved`` has the reached vertices over the edges of ``gone`` and ``left`` together, from the
    hubs that are at 0 there.
    """
    run = RunFolder(saved.sparkSession, scratch_dir(saved.sparkSession, "withdrawal"))
    old_hubs = saved.where("distance = 0").select("vertex")
    fallen = _fallen(run, saved, gone, left, old_hubs.join(hubs, "vertex", "left_anti"))
    if fallen is not None:
        sound = saved.join(fallen, "vertex", "left_anti")
        into = run.write(left.join(fallen.withColumnRenamed("vertex", "dst"), "dst", "left_semi").select("src", "dst"), "edges-into-fallen")
        around = run.write(sound.join(into.select(F.col("src").alias("vertex")), "vertex", "left_semi"), "around")
        saved = run.write(sound.unionByName(finish_search(run, into, around, [], [])), "mended")
    new_hubs = run.write(hubs.join(old_hubs, "vertex", "left_anti"), "new-hubs")
    if new_hubs.isEmpty():
        return saved
    started = saved.join(new_hubs, "vertex", "left_anti").unionByName(new_hubs.withColumn("distance", F.lit(0)))
    started = run.write(started, "started")
    from_new = left.join(new_hubs.withColumnRenamed("vertex", "src"), "src", "left_semi")
    lower = lower_distances(left, started, from_new)
    return started.join(lower, "vertex", "left_anti").unionByName(lower)


def withdraw_batch(table: VersionedTable, arcs: DataFrame, batch_no: int, k: int = 20) -> DataFrame:
    """Correct a saved ``vertex_summary`` as if ``batch_no`` had never been loaded.

    ``arcs`` has ``src, dst, batch_no`` of all batches. A batch that the newest version does not list
    changes nothing, so a second withdrawal is free.
    """
    if not table.has_batch(batch_no):
        return table.rows()
    gone, left = arc_edges(arcs.where(F.col("batch_no") == batch_no)), arc_edges(arcs.where(F.col("batch_no") != batch_no))
    run = RunFolder(table.spark, scratch_dir(table.spark, "lower-degrees"))
    saved = table.rows()
    degrees = _lower_degrees(run, saved, gone, left)
    hubs = run.write(_hubs(degrees, k), "hubs")
    reached = saved.where("distance IS NOT NULL").select("vertex", "distance")
    distances = distances_without(reached, gone, left, hubs)
    rows = degrees.drop("distance").join(distances, "vertex", "left")
    table.write_next(rows.select("vertex", "out_degree", "distance"), table.batches().where(F.col("batch_no") != batch_no))
    return table.rows()
