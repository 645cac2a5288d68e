"""Vertices entering and leaving the top sources, published while arcs arrive.

Each micro-batch stores its edge counts per load batch and source, ranks the load batches
from the oldest one it touched on, and publishes their changes anew. So rows that
arrive late correct what was published. Of the load batches before, it only needs the sum for each source that
has edges since then, and for the top sources of that time: no other can come to the top. Everything a micro-batch writes goes to folders with its number, so a
replay after a failure overwrites them and repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hubgraph.operators.hub_history import hub_changes
from hubgraph.streaming.degree import FILES_PER_BATCH, HUB_COUNT, parquet_stream, run_until_caught_up


def hub_changes_stream(
    spark: SparkSession, arcs_path: str, output: str, checkpoint: str, k: int = HUB_COUNT, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Run the stream until caught up; return the current ``batch_no, vertex, change`` rows."""
    arcs = parquet_stream(spark, arcs_path, files_per_batch).where(F.col("dst").isNotNull())

    def publish(batch: DataFrame, batch_id: int) -> DataFrame:
        counted = batch.groupBy("batch_no", "src").agg(F.count("*").alias("edges"))
        counted.write.mode("overwrite").parquet(f"{output}/counts/batch_id={batch_id}")
        counts = spark.read.parquet(f"{output}/counts").where(F.col("batch_id") <= batch_id)
        touched = counts.where(F.col("batch_id") == batch_id).agg(F.min("batch_no").cast("int").alias("since")).checkpoint()
        touched.write.mode("overwrite").parquet(f"{output}/since/batch_id={batch_id}")
        since = touched.first()["since"]
        if since is None:
            return spark.createDataFrame([], "batch_no int, vertex bigint, change string")
        recent = counts.where(F.col("batch_no") >= since).select("batch_no", "src", "edges")
        earlier = counts.where(F.col("batch_no") < since)
        last = earlier.agg(F.max("batch_no")).first()[0]
        if last is not None:
            known = recent.select("src").unionByName(_top_before(spark, output, batch_id, since)).distinct()
            sums = earlier.join(known, "src", "left_semi").groupBy("src").agg(F.sum("edges").alias("edges"))
            recent = recent.unionByName(sums.select(F.lit(last).alias("batch_no"), "src", "edges"))
        return hub_changes(recent, k).where(F.col("batch_no") >= since)

    run_until_caught_up(arcs.select("batch_no", "src"), f"{output}/changes", checkpoint, publish, "append")
    return current_changes(spark, output)


def _top_before(spark: SparkSession, output: str, batch_id: int, since: int) -> DataFrame:
    """``src``: the top sources before load batch ``since``, as published before micro-batch ``batch_id``."""
    changes = current_changes(spark, output, batch_id).where(F.col("batch_no") < since)
    newest = changes.groupBy(F.col("vertex").alias("src")).agg(F.max_by("change", "batch_no").alias("change"))
    return newest.where("change = 'enter'").select("src")


def current_changes(spark: SparkSession, output: str, before: int | None = None) -> DataFrame:
    """The published changes that no later micro-batch has published anew; can be read while the stream runs.

    With ``before``, only what micro-batches with smaller numbers published counts.
    """
    counted = F.lit(True) if before is None else F.col("batch_id") < before
    # One row per micro-batch: the oldest load batch that any later one touched.
    later = Window.orderBy(F.desc("batch_id")).rowsBetween(Window.unboundedPreceding, -1)
    redone = spark.read.parquet(f"{output}/since").where(counted).select("batch_id", F.min("since").over(later).alias("redone"))
    published = spark.read.parquet(f"{output}/changes").join(F.broadcast(redone), "batch_id")
    return published.where(F.col("redone").isNull() | (F.col("batch_no") < F.col("redone"))).select("batch_no", "vertex", "change")
