"""PageRank with a guaranteed error.

A vertex without out-edges gives its score to all vertices alike, and so does the random jump. What all get is
the same for every vertex, so the scores are proportional to the solution of
``y(v) = 1 + 0.85 * sum of y(u) / out_degree(u)`` over the edges from u to v, which needs no
global sum on the way.

Every vertex starts with an amount of 1 and passes on 0.85 of what it gets. An amount too small to matter
is not passed on. If a vertex keeps back at most c in all, the values are short by at most c times the exact
ones, because they are what an amount of 1 at every vertex comes to. So the work shrinks to the few
vertices where much still arrives, and the number of steps does not grow with the graph.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubgraph.session import RunFolder, scratch_dir

DAMPING = 0.85
#: Steps in one Spark job.
STEPS = 8
#: The amount that a vertex may keep back shrinks by this factor a step, slower than what is passed on.
PATIENCE = 0.97


def _steps(amounts: DataFrame, links: DataFrame, least: list[float]) -> DataFrame:
    """``vertex, value, fresh``: what each vertex passed on in these steps, and what it has yet to pass on.

    ``links`` has a row without a share from each vertex to itself, which keeps the vertex's value.
    """
    tables = ["amounts0 AS (SELECT vertex, 0D AS value, fresh FROM {amounts})"]
    for i, kept_back in enumerate(least):
        tables.append(f"""amounts{i + 1} AS (
            SELECT vertex, value, if(fresh > {kept_back!r}D, fresh, 0D) AS fresh FROM (
                SELECT l.dst AS vertex, sum(if(l.share IS NULL, a.value + a.fresh, 0D)) AS value, sum(coalesce(a.fresh * l.share, 0D)) AS fresh
                FROM amounts{i} a JOIN {{links}} l ON a.vertex = l.src AND (a.fresh > 0 OR l.share IS NULL) GROUP BY l.dst)
            WHERE value > 0 OR fresh > {kept_back!r}D)""")
    query = f"WITH {', '.join(tables)} SELECT * FROM amounts{len(least)}"
    return links.sparkSession.sql(query, amounts=amounts, links=links)


def page_rank(edges: DataFrame, error: float = 0.01) -> DataFrame:
    """``vertex, score`` for every vertex of ``edges``, within ``error`` of the exact score, relatively.

    Repeated edges count each time. The scores sum to 1; no edges give no rows.
    """
    spark = edges.sparkSession
    run = RunFolder(spark, scratch_dir(spark, "page-rank"))
    degrees = run.write(edges.groupBy("src").agg(F.count("*").alias("_degree")), "degrees")
    pairs = edges.groupBy("src", "dst").agg(F.count("*").alias("_n"))
    links = run.write(pairs.join(degrees, "src").select("src", "dst", (DAMPING * F.col("_n") / F.col("_degree")).alias("share")), "links")
    # Only what reaches a source is passed on; the other vertices get their values at the end.
    between = links.join(degrees.select(F.col("src").alias("dst")), "dst", "left_semi").select(links.columns)
    own = degrees.select("src", F.col("src").alias("dst"), F.lit(None).cast("double").alias("share"))
    between = run.write(between.unionByName(own), "links-between-sources")
    amounts, passed, step = degrees.select(F.col("src").alias("vertex"), F.lit(1.0).alias("fresh")), [], 0
    while not amounts.isEmpty():
        # These sum to half of the error; the other half is left for the total.
        least = [error / 2 * (1 - PATIENCE) * PATIENCE**i for i in range(step, step + STEPS)]
        after, step = run.write(_steps(amounts, between, least), f"amounts/{step}"), step + STEPS
        passed.append(after.select("vertex", "value"))
        amounts = after.where("fresh > 0").select("vertex", "fresh")
    if not passed:
        return spark.createDataFrame([], "vertex bigint, score double")
    sources = reduce(DataFrame.unionByName, passed).groupBy("vertex").agg(F.sum("value").alias("value"))
    given = links.join(sources.withColumnRenamed("vertex", "src"), "src").select(F.col("dst").alias("vertex"), (F.col("value") * F.col("share")).alias("value"))
    every = given.unionByName(degrees.select(F.col("src").alias("vertex"), F.lit(0.0).alias("value")))
    values = run.write(every.groupBy("vertex").agg((F.sum("value") + 1).alias("value")), "values")
    total = values.agg(F.sum("value")).first()[0]
    return values.select("vertex", (F.col("value") / F.lit(total)).alias("score"))
