"""Out-degrees, rankings and orderings of vertices.

Degrees count edge rows, not distinct neighbours: the graph is a multigraph,
so repeated edges and self-loops all count. Every count is a two-phase
aggregate (partial per map task, then final after the shuffle), so a source
holding a third of all edges still sends one row per task, not its edges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def out_degree(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``keys..., vertex, out_degree``: edge rows per source. Sinks have no row."""
    return edges.groupBy(*keys, F.col("src").alias("vertex")).agg(
        F.count(F.lit(1)).alias("out_degree")
    )


def top_k_vertices(
    df: DataFrame, k: int, by: str = "out_degree", tie_breakers: Sequence[str] = ("vertex",)
) -> DataFrame:
    """The ``k`` rows with the greatest ``by``; ties go to the smaller ``tie_breakers``.

    Never more than ``k`` rows, even when values tie at the cut. Spark plans this
    as a per-task top-k followed by one merge of at most k rows per task.
    """
    if k < 1:
        raise ValueError("k must be a positive integer")
    return df.orderBy(F.col(by).desc(), *[F.col(c).asc() for c in tie_breakers]).limit(k)


def ranked_top_k(
    df: DataFrame,
    k: int,
    keys: Sequence[str],
    by: str = "out_degree",
    tie_breakers: Sequence[str] = ("vertex",),
    rank_col: str = "rank",
) -> DataFrame:
    """Per group of ``keys``, the top ``k`` rows by ``by`` with their 1-based rank.

    ``k`` is a plain number, so Spark limits each group below the shuffle too (a
    partial window group limit) and each map task forwards at most k rows of a group.
    For a limit that differs by group, rank to the greatest one and filter on the rank.
    """
    order = [F.col(by).desc(), *[F.col(c).asc() for c in tie_breakers]]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def hubs(edges: DataFrame, k: int) -> DataFrame:
    """The ``k`` sources of greatest out-degree (ties toward the smaller id)."""
    return top_k_vertices(out_degree(edges), k)


def sort_vertices(df: DataFrame, by: str, ascending: bool = True) -> DataFrame:
    """Globally sort by ``by`` (then vertex), range-partitioned across tasks."""
    key = F.col(by).asc() if ascending else F.col(by).desc()
    return df.orderBy(key, F.col("vertex").asc())


def degree_distribution(degrees: DataFrame) -> DataFrame:
    """``out_degree, sources``: how many sources have each out-degree."""
    return degrees.groupBy("out_degree").agg(F.count(F.lit(1)).alias("sources"))
