"""Rankings and audits of edge files, on small hand-made inputs."""

from __future__ import annotations

import pytest

from hubgraph.operators.sketches import heavy_sources
from hubgraph.plans import file_jobs


@pytest.fixture()
def file_tables(spark, tmp_out):
    """Two edge files with saved lists: one list and one edge file have no valid line."""
    edges = [("a-case1", 1, "e 1 2"), ("a-case1", 2, "e 1 3"), ("a-case1", 3, "e 4 1"), ("a-case1", 4, "e 5 1"), ("b-case1", 1, "broken")]
    values = [("outputOD-a-case1-Final/part-r-00000", 1, "broken"), ("outputOD-b-case1-Final/part-r-00000", 1, "7\t3")]
    for name, rows in {"edge_lines": edges, "value_lines": values}.items():
        spark.createDataFrame(rows, "file_name string, line_no long, line string").write.parquet(f"{tmp_out}/{name}.parquet")
    return tmp_out


def test_audit_keeps_files_without_valid_lines(spark, file_tables):
    found = {tuple(r) for r in file_jobs.saved_hubs_audit(spark, file_tables).collect()}
    assert found == {
        ("a-case1", 1, None, None, 1, 2, "missing"),
        ("a-case1", 4, None, None, 2, 1, "missing"),
        ("b-case1", 7, 1, 3, None, None, "extra"),
    }


def test_ranking_limits_groups_before_the_shuffle(spark, file_tables):
    _, top, _ = file_jobs.ranked_files(spark, file_tables)
    assert "WindowGroupLimit" in top._jdf.queryExecution().optimizedPlan().toString()


def test_new_lines_are_appended_once(spark, tmp_out):
    lines = spark.createDataFrame([("f", 1, "e 1 2"), ("f", 2, "e 1 3")], "file_name string, line_no long, line string")
    assert file_jobs.append_new_lines(lines.where("line_no = 1"), f"{tmp_out}/lines").count() == 1
    for _ in range(2):
        assert file_jobs.append_new_lines(lines, f"{tmp_out}/lines").count() == 2


def test_heavy_sources_fill_the_ranking_when_degrees_are_equal(spark):
    edges = spark.range(40_000).selectExpr("id AS src", "id + 1 AS dst")
    assert heavy_sources(edges, 20).count() == 20


def test_late_rounds_read_only_sources_still_to_be_found(spark, tmp_out):
    edges = [("a-case1", i, f"e {s} {d}") for i, (s, d) in enumerate([(1, n) for n in range(2, 50)] + [(n, 1) for n in range(2, 50)] + [(49, 60), (60, 61), (61, 62), (62, 63)])]
    values = [("outputOD-a-case1-Final/part-r-00000", 1, "1\t48")]
    for name, rows in {"edge_lines": edges, "value_lines": values}.items():
        spark.createDataFrame(rows, "file_name string, line_no long, line string").write.parquet(f"{tmp_out}/{name}.parquet")
    _, rounds = file_jobs.search_files(spark, tmp_out, f"{tmp_out}/run")
    assert sorted(tuple(r)[1:] for r in rounds.collect()) == [(1, 51, 49), (2, 3, 50), (3, 2, 51), (4, 1, 52), (5, 0, 53)]
    assert {r["vertex"] for r in spark.read.parquet(f"{tmp_out}/run/sources/through=2").collect()} == {61, 62}
