"""Typed access to the Parquet tables the jobs read.

``arcs`` holds typed edges, ``edge_lines`` and ``value_lines`` the raw lines of
edge files and saved results, and ``seed_lists`` named sets of start vertices.
Every loader selects only the columns a job needs, so the Parquet scan reads
just those (Spark prunes the rest and pushes filters into the scan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``tables_dir`` (stored as ``<name>.parquet``)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def arc_edges(arcs: DataFrame) -> DataFrame:
    """The edges of ``arcs``: every row with a destination, repeats and self-loops kept."""
    return arcs.where(F.col("dst").isNotNull()).select("src", "dst")


def load_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``arc_edges`` of the ``arcs`` table in ``tables_dir``."""
    return arc_edges(read_table(spark, tables_dir, "arcs"))


def seeds_of(seed_lists: DataFrame, seed_set: str) -> DataFrame:
    """The distinct, non-null vertices of one seed set (names compare exactly)."""
    return (
        seed_lists.where((F.col("seed_set") == F.lit(seed_set)) & F.col("vertex").isNotNull())
        .select(F.col("vertex").cast("bigint").alias("vertex"))
        .distinct()
    )


def all_seeds(seed_lists: DataFrame) -> DataFrame:
    """Distinct, non-null ``(seed_set, vertex)`` pairs of every seed set."""
    return (
        seed_lists.where(F.col("vertex").isNotNull())
        .select("seed_set", F.col("vertex").cast("bigint").alias("vertex"))
        .distinct()
    )


def first_seed_set(seed_lists: DataFrame) -> str | None:
    """The smallest seed set name (binary order), the default set a job searches from.

    Only one aggregated value reaches the driver.
    """
    row = seed_lists.agg(F.min("seed_set").alias("name")).first()
    return None if row is None else row["name"]


def last_batch(arcs: DataFrame) -> int | None:
    """The newest load batch number in ``arcs``; one aggregated value."""
    row = arcs.agg(F.max("batch_no").alias("b")).first()
    return None if row is None else row["b"]
