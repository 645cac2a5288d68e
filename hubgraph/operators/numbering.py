"""Global row numbers for ordered data, without funnelling rows through one task.

A window with no PARTITION BY puts every row in a single task. Instead, each
partition of an already ordered DataFrame numbers its own rows, a small table
of per-partition counts gives each partition its starting offset, and that
table (one row per partition, so its size is bounded by the partition count)
is broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hubgraph.session import scratch_dir

# monotonically_increasing_id keeps the row's position within its partition in
# the lower 33 bits and the partition index above them.
_ROW_BITS = 33


def number_sorted_rows(df: DataFrame, order: list[Column], name: str = "row_no") -> DataFrame:
    """Sort ``df`` by ``order`` and add a 1-based ``name`` column in that order.

    ``order`` must be a total order (end it with a unique key) for the numbers
    to be reproducible. The sorted rows are written once to the checkpoint
    folder, so the sort runs once and the result does not depend on recomputation.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, "numbered")
    (
        df.orderBy(*order)
        .withColumn("_pos", F.monotonically_increasing_id())
        .write.parquet(path)
    )
    return _add_offsets(spark.read.parquet(path), name)


def number_file_lines(lines: DataFrame, name: str = "row_no") -> DataFrame:
    """Number the rows of ``spark.read.text`` over one file in file order.

    The block start of each split orders the splits; the position within a split
    comes from the row's position in its task.
    """
    spark = lines.sparkSession
    path = scratch_dir(spark, "lines")
    (
        lines.withColumn("_block", F.input_file_block_start())
        .withColumn("_pos", F.monotonically_increasing_id())
        .write.parquet(path)
    )
    stored = spark.read.parquet(path)
    blocks = stored.groupBy("_block").agg(
        F.count("*").alias("_n"), F.min("_pos").alias("_first")
    )
    offsets = blocks.select(
        "_block",
        "_first",
        (F.sum("_n").over(Window.orderBy("_block")) - F.col("_n")).alias("_offset"),
    )
    return (
        stored.join(F.broadcast(offsets), "_block")
        .withColumn(name, F.col("_offset") + F.col("_pos") - F.col("_first") + 1)
        .drop("_block", "_pos", "_first", "_offset")
    )


def _add_offsets(stored: DataFrame, name: str) -> DataFrame:
    part = F.shiftright(F.col("_pos"), _ROW_BITS)
    local = F.col("_pos") - F.shiftleft(part, _ROW_BITS)
    with_part = stored.withColumn("_part", part).withColumn("_local", local)
    counts = with_part.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset")
    )
    return (
        with_part.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_local") + 1)
        .drop("_pos", "_part", "_local", "_offset")
    )
