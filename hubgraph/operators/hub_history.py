"""The top-k sources after every load batch, and the vertices entering and leaving it.

hubs(b) is the top k of the out-degrees counted over batches up to b. All of
them are found in one pass, in parallel:

1. Sources are split into buckets by a hash of the vertex. Each bucket is
   swept once in batch order (one ``applyInPandas`` group per bucket; the
   number of buckets grows with the data, so a group stays bounded). Counts
   only grow, so a bucket's top k after batch b is the top k of its list
   after the batch before together with the sources batch b touched.
2. A bucket's list holds until the bucket's next batch with edges, so it is
   repeated over the batches in between; the global hubs(b) is the top k of
   the bucket lists holding at b: a source outside its bucket's top k has k
   better sources ahead of it. Each batch's ranking sees at most k rows per
   bucket.
3. Entries and exits compare hubs(b) with hubs of the previous present batch.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Source-batch counts per bucket the sweep aims at; more rows mean more buckets.
BUCKET_ROWS = 1_000_000

LIST_SCHEMA = "bucket int, batch_no int, next_batch int, vertex long, out_degree long"


def _sweep(k: int):
    def sweep(events: pd.DataFrame) -> pd.DataFrame:
        events = events.sort_values(["batch_no", "vertex"])
        bucket = int(events["bucket"].iloc[0])
        running: dict[int, int] = {}
        top: dict[int, int] = {}
        batches = []
        rows = []
        for batch_no, part in events.groupby("batch_no", sort=True):
            for vertex, count in zip(part["vertex"].tolist(), part["c"].tolist()):
                running[vertex] = running.get(vertex, 0) + count
            candidates = dict(top)
            candidates.update({v: running[v] for v in part["vertex"].tolist()})
            top = dict(sorted(candidates.items(), key=lambda kv: (-kv[1], kv[0]))[:k])
            batches.append(int(batch_no))
            rows.append(list(top.items()))
        out = []
        for i, (batch_no, listed) in enumerate(zip(batches, rows)):
            nxt = batches[i + 1] if i + 1 < len(batches) else None
            out.extend((bucket, batch_no, nxt, v, d) for v, d in listed)
        frame = pd.DataFrame(out, columns=["bucket", "batch_no", "next_batch", "vertex", "out_degree"])
        return frame.astype({"next_batch": "Int32"})

    return sweep


def hubs_by_batch(edges: DataFrame, k: int = 20, buckets: int | None = None) -> DataFrame:
    """``batch_no, rank, vertex, out_degree``: the top k over batches up to each present batch.

    ``edges`` has ``batch_no`` and ``src``, and may hold several edges in one row, with
    their number in ``edges``; ties go to the smaller vertex.
    """
    spark = edges.sparkSession
    # Ship the sweep with the task, so workers need no installed copy.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    per = (
        edges.groupBy(F.col("batch_no").cast("int").alias("batch_no"), F.col("src").alias("vertex"))
        .agg((F.sum("edges") if "edges" in edges.columns else F.count(F.lit(1))).alias("c"))
        .checkpoint()
    )
    if buckets is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
        buckets = max(partitions, -(-per.count() // BUCKET_ROWS))
    lists = (
        per.withColumn("bucket", F.pmod(F.xxhash64("vertex"), F.lit(buckets)).cast("int"))
        .groupBy("bucket")
        .applyInPandas(_sweep(k), LIST_SCHEMA)
    )
    present = per.select("batch_no").distinct()
    last = present.agg(F.max("batch_no").alias("b")).first()["b"]
    held = (
        lists.select(
            F.explode(
                F.sequence("batch_no", F.coalesce(F.col("next_batch") - 1, F.lit(last)))
            ).alias("batch_no"),
            "vertex",
            "out_degree",
        )
        .join(present, "batch_no", "left_semi")
    )
    rank = F.row_number().over(Window.partitionBy("batch_no").orderBy(F.desc("out_degree"), "vertex"))
    return held.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "batch_no", "rank", "vertex", "out_degree"
    )


def hub_changes(edges: DataFrame, k: int = 20, buckets: int | None = None) -> DataFrame:
    """``batch_no, vertex, change``: 'enter' or 'leave' the top k at each present batch."""
    hubs = hubs_by_batch(edges, k, buckets).select("batch_no", "vertex").checkpoint()
    present = edges.select(F.col("batch_no").cast("int").alias("batch_no")).distinct()
    # One row per present batch: the window runs over the batch list only.
    prev = present.select(
        "batch_no", F.lag("batch_no").over(Window.orderBy("batch_no")).alias("_prev")
    )
    before = hubs.join(prev, hubs["batch_no"] == prev["_prev"]).select(
        prev["batch_no"].alias("batch_no"), hubs["vertex"].alias("vertex")
    )
    cur = hubs.withColumn("_now", F.lit(True))
    old = before.withColumn("_was", F.lit(True))
    both = cur.join(old, ["batch_no", "vertex"], "full")
    return both.where(F.col("_now").isNull() | F.col("_was").isNull()).select(
        "batch_no", "vertex", F.when(F.col("_now"), F.lit("enter")).otherwise(F.lit("leave")).alias("change")
    )
