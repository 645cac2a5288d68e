"""The rest of a breadth-first search where most vertices can be reached by one edge only.

After a few rounds a search has dropped all edges to vertices it reached. Most vertices still
to be found then have one edge left that leads to them, often in long chains. Such a
vertex is as far from a start as the vertex before it, and one hop more. So its way back is followed
to the first vertex that is a start or can be reached in several ways, doubling the steps in every Spark job.
Only those few vertices are left to search, over edges as long as the ways between them. A
chain of a thousand hops takes ten jobs instead of a thousand rounds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubgraph.session import RunFolder


def _ways_back(run: RunFolder, single: DataFrame, keys: list[str]) -> DataFrame:
    """``keys..., vertex, up, steps``: for each vertex with one edge to it, where its way back ends and after how many hops.

    Most ways end after a hop or two. They are put aside, and only the others are followed further.
    """
    moving = known = run.write(single.withColumn("steps", F.lit(1)), "ways/0")
    moved, turn = None, 0
    while True:
        if turn:
            known = known.join(moving.select(*keys, F.col("up").alias("vertex")), [*keys, "vertex"], "left_semi")
        above = known.select(*keys, F.col("vertex").alias("up"), F.col("up").alias("_up"), F.col("steps").alias("_steps"))
        longer = moving.join(above, [*keys, "up"], "left").select(
            *keys,
            "vertex",
            F.coalesce("_up", "up").alias("up"),
            (F.col("steps") + F.coalesce("_steps", F.lit(0))).alias("steps"),
            F.col("_up").isNotNull().alias("moves"),
        )
        turn, before = turn + 1, moved
        ways = run.write(longer, f"ways/{turn}")
        # A table of their own tells Spark how few they are.
        moving = run.write(ways.where("moves").drop("moves"), f"moving/{turn}")
        moved = moving.count()
        ended = run.read_all([f"ways/{i + 1}" for i in range(turn)], ways.schema).where("NOT moves").drop("moves")
        known = ended.unionByName(moving)
        # Fewer ways move each time. If as many do as before, they go round in circles that nothing leads into.
        if moved in (0, before):
            return known


def finish_search(run: RunFolder, edges: DataFrame, starts: DataFrame, keys: list[str], labels: list[str]) -> DataFrame:
    """``keys..., vertex, labels..., distance`` of all vertices beyond ``starts``, which have those columns too.

    ``edges`` must hold no edge to a start or to a vertex that was reached before.
    """
    pairs = run.write(edges.where("src <> dst").select(*keys, "src", "dst").distinct(), "pairs")
    ends = pairs.groupBy(*keys, F.col("dst").alias("vertex")).agg(F.count("*").alias("_n"), F.min("src").alias("up"))
    ways = _ways_back(run, ends.where("_n = 1").select(*keys, "vertex", "up"), keys)
    several = ends.where("_n > 1").select(*keys, F.col("vertex").alias("dst"))
    begins = ways.select(*keys, F.col("vertex").alias("src"), "up", "steps")
    long = pairs.join(several, [*keys, "dst"], "left_semi").join(begins, [*keys, "src"], "left")
    long = long.groupBy(*keys, F.coalesce("up", "src").alias("vertex"), "dst").agg(F.min(F.coalesce("steps", F.lit(0)) + 1).alias("length"))
    long = run.write(long, "long-edges")

    def nearest(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys, "vertex").agg(F.min("best").alias("best"))

    def best(distance: Column) -> Column:
        return F.struct(distance.cast("int").alias("distance"), *labels)

    waves = [run.write(starts.select(*keys, "vertex", best(F.col("distance")).alias("best")), "waves/0")]
    while not waves[-1].isEmpty():
        wave = waves[-1].select(*keys, "vertex", "best.*").join(long, [*keys, "vertex"])
        reached = nearest(wave.select(*keys, F.col("dst").alias("vertex"), best(F.col("distance") + F.col("length")).alias("best")))
        known = nearest(reduce(DataFrame.unionByName, waves)).withColumnRenamed("best", "_known")
        nearer = reached.join(known, [*keys, "vertex"], "left").where(F.col("_known").isNull() | (F.col("best") < F.col("_known")))
        waves.append(run.write(nearer.drop("_known"), f"waves/{len(waves)}"))
    found = run.write(nearest(reduce(DataFrame.unionByName, waves)).select(*keys, "vertex", "best.*"), "branching")
    behind = ways.join(found.withColumnRenamed("vertex", "up"), [*keys, "up"]).withColumn("distance", F.col("distance") + F.col("steps"))
    columns = [*keys, "vertex", *labels, "distance"]
    return found.join(starts, [*keys, "vertex"], "left_anti").select(columns).unionByName(behind.select(columns))
