"""Edge-line and saved-line parsing on made-up lines, odd ones included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hubgraph.functions.parsing import edge_line_problem, edge_src_dst, value_line_problem, vertex_value

EDGE_LINES = [
    ("e 1 2", None, (1, 2)),
    ("e 01 -0 extra tokens", None, (1, 0)),
    ("e 9223372036854775807 -9223372036854775808", None, (9223372036854775807, -9223372036854775808)),
    ("e 9223372036854775808 1", "bad_src", (None, 1)),
    ("e +1 2", "bad_src", (None, 2)),
    ("e 1  2", "bad_dst", (1, None)),
    ("e 1 2\r", "bad_dst", (1, None)),
    ("e 1 ٣", "bad_dst", (1, None)),
    ("e 5 ", "too_few_tokens", (5, None)),
    ("57 53", "too_few_tokens", (53, None)),
    ("", "too_few_tokens", (None, None)),
]

VALUE_LINES = [
    ("7\t3", None, (7, 3)),
    ("007\t-3\tmore", None, (7, -3)),
    ("vertex\tdegree", "bad_vertex", (None, None)),
    ("693331\t1.5", "bad_value", (693331, None)),
    ("8\t", "too_few_fields", (8, None)),
    ("8 3", "too_few_fields", (None, None)),
]


@pytest.mark.parametrize("kind", ["edge", "value"])
def test_reasons_and_fields(spark, kind):
    cases = EDGE_LINES if kind == "edge" else VALUE_LINES
    problem, fields = (edge_line_problem, edge_src_dst) if kind == "edge" else (value_line_problem, vertex_value)
    df = spark.createDataFrame([(line,) for line, _, _ in cases], "line string")
    a, b = fields(F.col("line"))
    rows = df.select("line", problem(F.col("line")).alias("reason"), a.alias("a"), b.alias("b")).collect()
    got = {r.line: (r.reason, (r.a, r.b)) for r in rows}
    assert got == {line: (reason, parsed) for line, reason, parsed in cases}
