"""Mixing document sources to target weights by weighted sampling without replacement.

Each source gets a target in words from its weight, at most ``max_epochs`` times its
size; what a full source cannot take is shared among the others. A source is then taken
in whole epochs, and the rest of its target goes to the documents with the smallest
exponential keys. A key is scaled by the document's quality weight, so better documents
come first more often (Efraimidis and Spirakis, 2006). Keys come from a hash of id and
text: reruns take the same words.

No task ever holds a source. Keys are cut into about as many ranges as the square root
of the number of rows; running word counts are summed over ranges first, then inside
each range.

Null text has no words and nothing of it is taken. Rows with a null source form a source
of their own, the last one. Repeated rows are separate documents. An empty table gives
an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hubgraph.operators.numbering import number_sorted_rows
from hubgraph.session import scratch_dir
from hubgraph.sources.tables import read_table

WEIGHTS = (5, 2, 1)
#: The mix holds this share of all words, and no source more often than this.
SHARE, MAX_EPOCHS = 1.5, 2
#: Sampling weights of documents labelled good and bad; all others weigh 1.
GOOD, BAD = 2.0, 0.5

SPACE, WORD = r"[\x20\x09-\x0D]", r"[^\x20\x09-\x0D]"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(f"{WORD}+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``(source, source_size, target)`` for ``sizes(source, source_size)``.

    Sources take the ``weights`` in turn, by code point. Uncapped sources get the same
    number of words per weight; the loop raises that level as sources reach their cap.
    """
    numbered = number_sorted_rows(sizes, [F.col("source").asc_nulls_last()], "source_no")
    cycle = F.array(*map(F.lit, weights))
    sources = numbered.withColumn("weight", F.get(cycle, ((F.col("source_no") - 1) % len(weights)).cast("int")))
    cap = max_epochs * F.col("source_size")
    level, full = 0.0, -1
    while True:
        capped = cap < level * F.col("weight")
        now = sources.agg(
            F.sum("source_size").alias("words"), F.count(F.when(capped, 1)).alias("full"),
            F.sum(F.when(capped, cap)).alias("taken"), F.sum(F.when(~capped, F.col("weight"))).alias("open"),
        ).first()
        if now["full"] == full or not now["open"]:
            break
        full = now["full"]
        level = (share * (now["words"] or 0) - (now["taken"] or 0)) / now["open"]
    return sources.select("source", "source_size", F.least(cap.cast("double"), level * F.col("weight")).alias("target"))


def mix(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, source, size, tie, quality, ...)`` with ``source_size``, ``target`` and ``taken`` words.

    ``tie`` is a hash that tells rows with the same id apart. The document at the edge of
    a source's target is taken in part.
    """
    rows = max(1, docs.count())
    unit = (F.pmod(F.xxhash64("doc_id", "tie"), F.lit(1 << 53)) + 0.5) / float(1 << 53)
    ranges = math.isqrt(rows) + 1
    keyed = docs.withColumn("_key", -F.log(unit) / F.col("quality")).withColumn("_range", ((1 - F.exp(-F.col("_key"))) * ranges).cast("int"))
    path = scratch_dir(docs.sparkSession, "mix-ranges")
    keyed.groupBy("source", "_range").agg(F.sum("size").alias("_words")).write.parquet(path)
    sums = docs.sparkSession.read.parquet(path)
    targets = source_targets(sums.groupBy("source").agg(F.sum("_words").alias("source_size")))
    ahead = F.sum("_words").over(Window.partitionBy("source").orderBy("_range")) - F.col("_words")
    starts = sums.withColumn("_start", ahead).alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
    starts = starts.select(F.col("s.source").alias("_source"), F.col("_range").alias("_at"), "_start", "source_size", "target")
    inside = Window.partitionBy("source", "_range").orderBy("_key", "doc_id", "tie", "size").rowsBetween(Window.unboundedPreceding, -1)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    left = F.round(F.col("target") - epochs * F.col("source_size")) - F.col("_start") - F.col("_before")
    return (
        keyed.withColumn("_before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_range") == F.col("_at")))
        .withColumn("taken", (epochs * F.col("size") + F.greatest(F.lit(0), F.least(left, F.col("size")))).cast("long"))
        .drop("_key", "_range", "_before", "_source", "_at", "_start")
    )


def _quality(rows: DataFrame, labels: DataFrame) -> DataFrame:
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("_good"))
    weight = F.when(F.col("_good") == 1, GOOD).when(F.col("_good") == 0, BAD).otherwise(1.0)
    return rows.join(known, "doc_id", "left").withColumn("quality", weight).drop("_good")


def mixed_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The mix itself, with the columns of ``docs``: a row for every time a document is taken.

    Documents are taken whole. The one at the edge of a source's target comes once more if
    at least half of its words fit. The columns of ``docs`` travel in one, so their names are free.
    """
    row = F.struct(*docs.columns).alias("row")
    sized = docs.select(row, "doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("tie"))
    taken = mix(_quality(sized, labels)).where("taken > 0")
    times = F.floor(F.col("taken") / F.col("size") + 0.5).cast("int")
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), times))).select("row.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    docs = read_table(spark, tables_dir, "documents")
    path = scratch_dir(spark, "document-sizes")
    docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("tie")).write.parquet(path)
    rows = _quality(spark.read.parquet(path), read_table(spark, tables_dir, "labels"))
    return mix(rows).select("doc_id", "size", "source_size", "target", "taken")
