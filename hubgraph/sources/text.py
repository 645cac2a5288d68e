"""Edge files and saved results as text: readers, validators and the writer.

Edge files hold ``<tag> <src> <dst>[ <more>...]`` with single spaces; only
tokens 1 and 2 are read. Saved results hold ``vertex<TAB>value`` lines. Both
readers use a fixed positional schema: nothing is inferred and no header is
expected. In ``"fail"`` mode the first malformed line raises; in ``"drop"``
mode malformed lines are skipped. The check is a filter, so Spark cannot prune
it away even when a caller uses only one of the columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hubgraph.functions.parsing import (
    edge_line_problem,
    edge_src_dst,
    value_line_problem,
    vertex_value,
)

MODES = ("fail", "drop")


def _check_mode(on_malformed: str) -> None:
    if on_malformed not in MODES:
        raise ValueError(f"on_malformed must be one of {MODES}, not {on_malformed!r}")


def _enforce(df: DataFrame, valid: Column, on_malformed: str, what: str) -> DataFrame:
    if on_malformed == "drop":
        return df.where(valid)
    message = F.concat(F.lit(f"malformed {what}: "), F.col("line"))
    return df.where(F.when(valid, F.lit(True)).otherwise(F.raise_error(message)))


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(file_name, line_no)``: redelivered copies are identical, any serves."""
    return lines.dropDuplicates(["file_name", "line_no"])


def parse_edge_lines(lines: DataFrame, on_malformed: str = "drop") -> DataFrame:
    """Add ``src`` and ``dst`` to a DataFrame of edge ``line`` strings.

    Other columns pass through; repeated edges stay separate rows.
    """
    _check_mode(on_malformed)
    src, dst = edge_src_dst(F.col("line"))
    parsed = lines.withColumn("src", src).withColumn("dst", dst)
    valid = F.col("src").isNotNull() & F.col("dst").isNotNull()
    return _enforce(parsed, valid, on_malformed, "edge line")


def parse_value_lines(lines: DataFrame, value_col: str = "value", on_malformed: str = "drop") -> DataFrame:
    """Add ``vertex`` and ``value_col`` to a DataFrame of saved result ``line`` strings."""
    _check_mode(on_malformed)
    vertex, value = vertex_value(F.col("line"))
    parsed = lines.withColumn("vertex", vertex).withColumn(value_col, value)
    valid = F.col("vertex").isNotNull() & F.col(value_col).isNotNull()
    return _enforce(parsed, valid, on_malformed, "result line")


def malformed_edge_lines(lines: DataFrame) -> DataFrame:
    """The malformed edge lines with the first reason each fails (a quarantine table)."""
    return lines.withColumn("reason", edge_line_problem(F.col("line"))).where(
        F.col("reason").isNotNull()
    )


def malformed_value_lines(lines: DataFrame) -> DataFrame:
    """The invalid saved result lines with the first reason each fails."""
    return lines.withColumn("reason", value_line_problem(F.col("line"))).where(
        F.col("reason").isNotNull()
    )


def read_edge_list(spark: SparkSession, path: str, on_malformed: str = "fail") -> DataFrame:
    """Edges ``(src, dst)`` of the edge text files at ``path``, one row per valid line."""
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    return parse_edge_lines(lines, on_malformed).select("src", "dst")


def read_vertex_values(
    spark: SparkSession, path: str, value_col: str = "value", on_malformed: str = "fail"
) -> DataFrame:
    """``(vertex, value_col)`` of the saved tab-separated results at ``path``.

    A missing or non-integer field is malformed; fields after the second are ignored.
    """
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    return parse_value_lines(lines, value_col, on_malformed).select("vertex", value_col)


def write_vertex_values(
    df: DataFrame,
    path: str,
    value_col: str | None = None,
    order_by: list[Column] | None = None,
    single_file: bool = False,
    mode: str = "errorifexists",
) -> None:
    """Save ``vertex<TAB>value`` lines with no header or quoting.

    By default many unordered part files are written in parallel. With
    ``order_by`` the rows are range-partitioned and sorted across the cluster,
    so part files hold consecutive, ordered runs. With ``single_file`` the
    sorted rows are written by one task into one ordered file, as a reader of a
    single result file expects. An existing ``path`` is refused unless ``mode``
    says otherwise, and is then left unchanged.
    """
    value_col = value_col or next(c for c in df.columns if c != "vertex")
    lines = df.select(
        "vertex",
        value_col,
        F.concat_ws("\t", F.col("vertex").cast("string"), F.col(value_col).cast("string")).alias(
            "value"
        ),
    )
    if single_file:
        ordered = lines.repartition(1).sortWithinPartitions(*(order_by or [F.col("vertex")]))
        ordered.select("value").write.mode(mode).text(path)
    elif order_by:
        lines.orderBy(*order_by).select("value").write.mode(mode).text(path)
    else:
        lines.select("value").write.mode(mode).text(path)
