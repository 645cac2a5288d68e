"""The whole pipeline on a table whose extra columns are named like working columns of its stages."""

from __future__ import annotations

import os

import corpus_pipeline
from pyspark.sql import functions as F

CLASHING = ("size", "quality", "taken", "target", "source_size", "tie", "toxic_score", "_sha", "_key", "row")


def test_stages_keep_whole_rows(spark, small_tables_dir, tmp_path):
    folder = str(tmp_path)
    docs = spark.read.parquet(os.path.join(small_tables_dir, "documents.parquet"))
    docs.withColumns({c: F.concat(F.lit(c), F.col("doc_id")) for c in CLASHING}).write.parquet(f"{folder}/documents.parquet")
    spark.read.parquet(os.path.join(small_tables_dir, "labels.parquet")).write.parquet(f"{folder}/labels.parquet")
    docs = given = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        assert docs.columns == given.columns
        assert 0 < docs.distinct().count() == docs.distinct().join(given, given.columns).count()
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert encoded.count() == docs.count()
