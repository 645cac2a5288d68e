"""Dropping lines that many documents repeat.

Every document's lines are reduced to keys: stripped of white space at both ends and
A-Z lower-cased. A key found in at least ``min_docs`` documents loses all its lines
everywhere; the other lines stay in place. Only 128-bit hashes of keys are counted and
joined, once per key and document, and each text is moved once, to meet its own list of
keys to drop.

Null and empty texts are one empty line, and lines of white space alone never go.
Repeated rows count as separate documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubgraph.session import scratch_dir
from hubgraph.sources.tables import read_table

MIN_DOCS = 10
SPACE = b" \t\n\x0b\x0c\r"


def line_key(line: bytes) -> bytes | None:
    """The hash of a normalised line; None for a line without text."""
    text = line.strip(SPACE).lower()  # bytes lower-case A-Z only
    return xxhash.xxh3_128_digest(text) if text else None


def _lines(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split(b"\n")


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [{*map(line_key, _lines(t))} - {None} for t in batch["text"].to_pylist()]
        owners = pa.array([i for i, keys in enumerate(found) for _ in keys], pa.int64())
        yield pa.RecordBatch.from_arrays([batch["text_key"].take(owners), pa.array([k for keys in found for k in keys], pa.binary())], ["text_key", "key"])


def _drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, repeated in zip(batch["text"].to_pylist(), batch["repeated"].to_pylist(), strict=True):
            lines, gone = _lines(text), set(repeated or ())
            kept = [line for line in lines if line_key(line) not in gone] if gone else lines
            rows.append((b"\n".join(kept).decode("utf-8", "surrogatepass"), len(lines), len(lines) - len(kept)))
        columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.string(), pa.int64(), pa.int64()))]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "kept_text", "n_lines", "n_dropped"])


def drop_repeated_lines(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """``doc_id``, ``kept_text``, ``n_lines`` before dropping and ``n_dropped`` for every row of ``docs``."""
    texts = docs.select("doc_id", F.coalesce(F.xxhash64("text"), F.lit(0)).alias("text_key"), "text")
    path = scratch_dir(docs.sparkSession, "line-keys")
    texts.select("text_key", "text").mapInArrow(_keys, "text_key long, key binary").write.parquet(path)
    keys = docs.sparkSession.read.parquet(path)
    frequent = keys.groupBy("key").agg(F.count("*").alias("docs")).where(F.col("docs") >= min_docs).select("key")
    repeated = keys.join(frequent, "key").groupBy("text_key").agg(F.collect_set("key").alias("repeated"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return texts.join(repeated, "text_key", "left").mapInArrow(_drop, f"doc_id {id_type}, kept_text string, n_lines long, n_dropped long")


def repeated_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses when lines found in ten documents or more go."""
    dropped = drop_repeated_lines(read_table(spark, tables_dir, "documents"))
    return dropped.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


#: The same result by joining the lines themselves, for tables without repeated ids.
REPEATED_LINE_REMOVAL_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line, generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS pos
    FROM documents
), keyed AS (
    SELECT *, translate(trim(line, E' \t\n\x0b\x0c\r'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM lines
), repeated AS (
    SELECT key FROM keyed WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(r.key) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (r.key IS NULL), '')) AS kept_sha256
FROM keyed k LEFT JOIN repeated r ON k.key = r.key GROUP BY doc_id
"""
