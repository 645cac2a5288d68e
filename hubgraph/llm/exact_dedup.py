"""Exact duplicate detection by naming fixed-size blocks of text.

Equal blocks get the same integer name, different blocks different ones. Names of
adjacent blocks are then paired and the pairs named in turn, until one name stands
for each text. Texts share a final name only if they are identical.

Only the first level moves text, each distinct block once per task. After it, jobs
carry integers. Blocks travel as two 64-bit hashes whose freedom from collisions is
checked against the blocks themselves; if two blocks ever share both, they are hashed
again with other seeds.

Null text counts as empty, and empty texts equal each other. Of equal texts the row
with the largest id stays; null ids rank lowest, and of rows repeated with the same id
exactly one stays. An empty table gives an empty result.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hubgraph.operators.numbering import number_sorted_rows
from hubgraph.session import scratch_dir
from hubgraph.sources.tables import read_table

BLOCK_CHARS = 8192


def _blocks(text: Column, block_chars: int) -> Column:
    """The text cut into pieces of ``block_chars`` code points; the last may be shorter."""
    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    return F.when(F.length(text) <= block_chars, F.array(text)).otherwise(pieces)


def _block_names(texts: DataFrame, block_chars: int) -> tuple[DataFrame, int]:
    """Integer names ``(key, name)`` of all distinct blocks, and the seed of their keys."""
    for seed in count():
        distinct = texts.select(F.explode(_blocks(F.col("text"), block_chars)).alias("block")).select(_key(F.col("block"), seed).alias("key"), "block").distinct()
        keys = distinct.groupBy("key").agg(F.count("*").alias("blocks"))
        names = number_sorted_rows(keys, [F.col("key")], "name")
        if names.where("blocks > 1").isEmpty():
            return names.select("key", "name"), seed
    raise AssertionError("unreachable")


def _key(block: Column, seed: int) -> Column:
    return F.struct(F.xxhash64(F.lit(2 * seed), block).alias("a"), F.xxhash64(F.lit(2 * seed + 1), block).alias("b"))


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def name_texts(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``row_id``, ``text_sha256`` and the text's name.

    The name is ``(level, name)``: the number of pairings, and the integer of that level.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    names, seed = _block_names(texts, block_chars)
    rows = _stored(
        texts.select(
            F.monotonically_increasing_id().alias("row_id"), "doc_id", F.sha2("text", 256).alias("text_sha256"),
            F.transform(_blocks(F.col("text"), block_chars), lambda b: _key(b, seed)).alias("keys"),
        ),
        "block-keys",
    )
    pieces = rows.select("row_id", F.size("keys").alias("parts"), F.posexplode("keys").alias("pos", "key")).join(names, "key").drop("key")
    whole = pieces.where("parts = 1").select("row_id", F.lit(0).alias("level"), "name")
    pieces, level = _stored(pieces.where("parts > 1"), "block-names"), 0
    while not pieces.isEmpty():
        level += 1
        pairs = pieces.groupBy("row_id", F.shiftright("pos", 1).alias("pos"), F.ceil(F.col("parts") / 2).cast("int").alias("parts")).agg(
            F.max(F.when(F.col("pos") % 2 == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(F.col("pos") % 2 == 1, F.col("name"))), F.lit(0)).alias("right"),
        )
        pairs = _stored(pairs, "name-pairs")
        names = number_sorted_rows(pairs.select("left", "right").distinct(), [F.col("left"), F.col("right")], "name")
        named = _stored(pairs.join(names, ["left", "right"]).drop("left", "right"), "block-names")
        whole = whole.unionByName(named.where("parts = 1").select("row_id", F.lit(level).alias("level"), "name"))
        pieces = named.where("parts > 1")
    return rows.drop("keys").join(whole, "row_id")


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """For every row the id of the equal text that stays, the group's size and whether it stays itself."""
    named = _stored(name_texts(docs), "text-names")
    groups = named.groupBy("level", "name").agg(F.max(F.struct("doc_id", "row_id")).alias("last"), F.count("*").alias("group_size"))
    return named.join(groups, ["level", "name"]).select(
        "doc_id", F.col("last.doc_id").alias("keep_id"), "group_size", (F.col("row_id") == F.col("last.row_id")).alias("kept"), "text_sha256"
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    kept = duplicate_groups(docs).where("kept").select(F.col("doc_id").alias("_kept_id"), F.col("text_sha256").alias("_kept_sha"))
    sha = F.sha2(F.coalesce("text", F.lit("")), 256).alias("sha")
    hashed = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", sha)
    matching = hashed.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept_id")) & (F.col("sha") == F.col("_kept_sha")), "left_semi")
    return matching.dropDuplicates(["doc_id", "sha"]).select("row.*")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat another one exactly, and which copy stays."""
    return duplicate_groups(read_table(spark, tables_dir, "documents"))


#: The same result computed by grouping on the text itself, for tables without repeated rows.
EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
