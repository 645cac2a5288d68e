"""Estimates with bounded error and bounded memory.

Distinct counts use Spark's HyperLogLog++ and quantiles its mergeable
quantile summaries; both merge small partial states, so nothing proportional
to the data is shuffled. Heavy sources use a Misra-Gries summary: each task
keeps at most ``counters`` candidates, the summaries merge by adding counts,
and every estimate undercounts by at most edges / (counters + 1).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubgraph.operators.degree import top_k_vertices

#: Relative standard deviation of the HyperLogLog++ sketches (0.5%).
DISTINCT_RSD = 0.005

#: Rank accuracy of the quantile summaries: rank error at most n / 10,000.
QUANTILE_ACCURACY = 10_000

#: Misra-Gries candidates kept per task; the undercount is at most E / 4,001.
HEAVY_COUNTERS = 4_000


def approx_distinct(df: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
    """One row: an estimate of the distinct values across ``columns``."""
    values = df.select(F.explode(F.array(*columns)).alias("_v")) if len(columns) > 1 else df.select(
        F.col(columns[0]).alias("_v")
    )
    return values.agg(F.approx_count_distinct("_v", DISTINCT_RSD).cast("bigint").alias(name))


def approx_quantiles(df: DataFrame, column: str, qs: Sequence[float]) -> DataFrame:
    """``q, value`` for each quantile ``q`` of ``column``."""
    est = df.agg(F.percentile_approx(column, list(qs), QUANTILE_ACCURACY).alias("_values"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_values").alias("value"))
    return est.select(F.explode(pairs).alias("_p")).select(
        F.col("_p.q").cast("double").alias("q"), F.col("_p.value").cast("bigint").alias("value")
    )


def _misra_gries(counters: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = pd.Series(dtype="int64")
        for batch in batches:
            kept = kept.add(batch["src"].value_counts(), fill_value=0).astype("int64")
            if len(kept) > counters:
                # Subtracting the (counters + 1)-th largest count from the larger
                # ones undercounts each by at most rows / (counters + 1) over the
                # whole partition. Those that tie with it stay with a count of
                # zero, so that sources of equal degree still fill the ranking.
                largest = kept.nlargest(counters + 1)
                kept = largest.iloc[:-1] - largest.iloc[-1]
        yield pd.DataFrame({"vertex": kept.index.astype("int64"), "count": kept.values.astype("int64")})

    return summarize


def heavy_sources(edges: DataFrame, k: int, counters: int = HEAVY_COUNTERS) -> DataFrame:
    """``vertex, out_degree_estimate`` for the ``k`` heaviest sources of ``edges``.

    Each estimate is at most the true out-degree and at least the true
    out-degree minus edges / (counters + 1). Only the per-task summaries, at
    most ``counters`` rows each, are shuffled.
    """
    summaries = edges.select("src").mapInPandas(_misra_gries(counters), "vertex long, count long")
    merged = summaries.groupBy("vertex").agg(F.sum("count").alias("out_degree_estimate"))
    return top_k_vertices(merged, k, by="out_degree_estimate")
