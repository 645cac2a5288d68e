"""Preparing the document corpus for training, stage by stage.

Toxic documents go first, then exact copies, then all but one document of each group of
near copies. What remains is mixed to target weights by source and encoded as tokens.
Each stage's result is written to the checkpoint folder and read again, so a stage that
fails can be repeated alone. All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubgraph.llm import exact_dedup, mixing, ngram_join, toxicity, word_bpe
from hubgraph.session import scratch_dir
from hubgraph.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents scored below one half by the clause grammar."""
    grammar = toxicity.fit_grammar(docs, toxicity.training_labels(read_table(spark, tables_dir, "labels")))
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")  # so that the table may have a column named as the score
    return toxicity.score_toxicity(rows, grammar, ["row"]).where("toxic_score < 0.5").select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts: the one with the largest id."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    return ngram_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents taken to each source's target, as often as the mix takes them."""
    return mixing.mixed_documents(docs, read_table(spark, tables_dir, "labels"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document of the mix."""
    return word_bpe.encode_documents(docs, word_bpe.read_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages applied to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
