"""Size and shape figures of a graph."""

from __future__ import annotations

from hubgraph.plans.arcs_jobs import graph_profile


def test_profile_counts_vertices_apart_from_pairs(spark, tmp_path):
    rows = [(1, 2), (1, 2), (1, 3), (2, 2), (2, 2), (4, None), (5, 1)]
    spark.createDataFrame(rows, "src long, dst long").write.parquet(str(tmp_path / "arcs.parquet"))
    found = graph_profile(spark, str(tmp_path))
    assert found.first().asDict() == {
        "edges": 6, "null_dst_rows": 1, "vertices": 4, "sources": 3, "sinks": 1, "self_loops": 2, "duplicate_surplus": 2, "max_out_degree": 3
    }
    # A task that lists vertices must not hold a table of pairs too.
    lines = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    for i, line in enumerate(lines):
        if "Generate explode" in line:
            below = [lines[j] for j in range(i + 1, len(lines)) if all(depth[n] > depth[i] for n in range(i + 1, j + 1))]
            assert below and not any("Aggregate" in b for b in below)


def test_profile_reads_the_table_once_for_figures_of_one_kind(spark, tmp_path):
    spark.createDataFrame([], "src long, dst long").write.parquet(str(tmp_path / "arcs.parquet"))
    found = graph_profile(spark, str(tmp_path))
    assert set(found.first()) == {0}
    # Plain row counts, pairs, vertices and sources.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 4
