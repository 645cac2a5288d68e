"""Queries over the arcs table compared with DuckDB reference SQL at sf0.01."""

from __future__ import annotations

import os

import pytest

from hubgraph.plans import arcs_jobs

CASES = {
    "out_degree": (arcs_jobs.out_degree, arcs_jobs.OUT_DEGREE_SQL),
    "top_out_degree": (arcs_jobs.top_out_degree, arcs_jobs.TOP_OUT_DEGREE_SQL),
    "degree_distribution": (arcs_jobs.degree_distribution, arcs_jobs.DEGREE_DISTRIBUTION_SQL),
    "out_degree_by_batch": (arcs_jobs.out_degree_by_batch, arcs_jobs.OUT_DEGREE_BY_BATCH_SQL),
    "repeated_edges": (arcs_jobs.repeated_edges, arcs_jobs.REPEATED_EDGES_SQL),
    "sink_vertices": (arcs_jobs.sink_vertices, arcs_jobs.SINK_VERTICES_SQL),
    "graph_profile": (arcs_jobs.graph_profile, arcs_jobs.GRAPH_PROFILE_SQL),
    "hub_cut_ties": (arcs_jobs.hub_cut_ties, arcs_jobs.HUB_CUT_TIES_SQL),
    "hub_bfs": (arcs_jobs.hub_bfs, arcs_jobs.HUB_BFS_SQL),
    "uncapped_hub_bfs": (arcs_jobs.uncapped_hub_bfs, arcs_jobs.UNCAPPED_HUB_BFS_SQL),
    "distance_histogram": (arcs_jobs.distance_histogram, arcs_jobs.DISTANCE_HISTOGRAM_SQL),
    "bounded_hop_reach": (arcs_jobs.bounded_hop_reach, arcs_jobs.BOUNDED_HOP_REACH_SQL),
    "unreached_sources": (arcs_jobs.unreached_sources, arcs_jobs.UNREACHED_SOURCES_SQL),
    "reached_degree_profile": (arcs_jobs.reached_degree_profile, arcs_jobs.REACHED_DEGREE_PROFILE_SQL),
    "hub_changes_by_batch": (arcs_jobs.hub_changes_by_batch, arcs_jobs.HUB_CHANGES_BY_BATCH_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, duckdb_rows, name, scale):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    job, sql = CASES[name]
    got = sorted(tuple(r) for r in job(spark, tables_dir).collect())
    assert got == duckdb_rows(tables_dir, sql)
