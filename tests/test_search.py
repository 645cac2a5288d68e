"""The frontier search against a plain breadth-first search on small graphs."""

from __future__ import annotations

import random
from collections import deque

import numpy as np
import pytest
from pyspark.sql import functions as F

from hubgraph.operators import search
from hubgraph.operators.components import connected_components
from hubgraph.operators.page_rank import _steps as page_rank_steps
from hubgraph.operators.page_rank import page_rank
from hubgraph.operators.search import frontier_search
from hubgraph.operators.traversal import reached_by_one
from hubgraph.operators.tree_routes import finish_search
from hubgraph.session import RunFolder


def brute_bfs(edges, seeds, reverse=False, max_depth=None):
    out = {}
    for s, d in edges:
        a, b = (d, s) if reverse else (s, d)
        out.setdefault(a, []).append(b)
    dist = {s: 0 for s in seeds}
    queue = deque(seeds)
    while queue:
        v = queue.popleft()
        if max_depth is not None and dist[v] >= max_depth:
            continue
        for w in out.get(v, []):
            if w not in dist:
                dist[w] = dist[v] + 1
                queue.append(w)
    return dist


def nearest_label(edges, seeds):
    """Smallest seed among the nearest seeds of each reached vertex."""
    per_seed = {s: brute_bfs(edges, [s]) for s in seeds}
    best = {}
    for s, dist in per_seed.items():
        for v, d in dist.items():
            if v not in best or (d, s) < best[v]:
                best[v] = (d, s)
    return {v: (s, d) for v, (d, s) in best.items()}


def graph(seed, n=40, m=90, chain=30):
    """Random edges and a long thin tail, which in odd cases has shortcuts, branches and circles nothing leads into."""
    rnd = random.Random(seed)
    extra = [(n + rnd.randrange(chain), n + rnd.randrange(chain + 9)) for _ in range(12)] if seed % 2 else []
    extra += [(200, 201), (201, 202), (202, 200), (202, 203)] if seed % 2 else []
    edges = [(rnd.randrange(n), rnd.randrange(n)) for _ in range(m)]
    edges += [(i, i + 1) for i in range(n, n + chain)]  # a long thin tail
    edges += [*extra, (0, n), (5, 5), (1, 2), (1, 2)]  # self-loop and a repeated edge
    return edges


@pytest.fixture(params=[True, False], ids=["heavy-sources", "plain"])
def heavy(request, monkeypatch):
    """With the low limit, sources of more than two edges are dealt to several parts."""
    if request.param:
        monkeypatch.setattr(search, "HEAVY_EDGES", 2)


@pytest.mark.parametrize("case", range(4))
def test_distances_match_plain_bfs(spark, case, heavy):
    edges = graph(case)
    seeds = [0, 3, 999]  # 999 is in no edge and still reports distance 0
    got = frontier_search(
        spark.createDataFrame(edges, "src long, dst long"),
        spark.createDataFrame([(s,) for s in seeds], "vertex long"),
    )
    assert {r.vertex: r.distance for r in got.collect()} == brute_bfs(edges, seeds)


def test_reverse_and_depth_limit(spark, heavy):
    edges = graph(7)
    df = spark.createDataFrame(edges, "src long, dst long")
    seeds = spark.createDataFrame([(2,)], "vertex long")
    rev = frontier_search(df, seeds, reverse=True)
    assert {r.vertex: r.distance for r in rev.collect()} == brute_bfs(edges, [2], reverse=True)
    near = frontier_search(df, seeds, max_depth=2)
    assert {r.vertex: r.distance for r in near.collect()} == brute_bfs(edges, [2], max_depth=2)


def test_nearest_seed_label(spark, heavy):
    edges = graph(11)
    seeds = [1, 4, 9]
    got = frontier_search(
        spark.createDataFrame(edges, "src long, dst long"),
        spark.createDataFrame([(s, s) for s in seeds], "vertex long, hub long"),
        label="hub",
    )
    assert {r.vertex: (r.hub, r.distance) for r in got.collect()} == nearest_label(edges, seeds)


def test_keyed_searches_are_independent(spark):
    graphs = {"a": graph(1), "b": graph(2)}
    seeds = {"a": [0], "b": [3, 4]}
    edges = spark.createDataFrame([(k, s, d) for k, es in graphs.items() for s, d in es], "k string, src long, dst long")
    seed_df = spark.createDataFrame([(k, s) for k, ss in seeds.items() for s in ss], "k string, vertex long")
    got = frontier_search(edges, seed_df, keys=["k"]).collect()
    for k in graphs:
        assert {r.vertex: r.distance for r in got if r.k == k} == brute_bfs(graphs[k], seeds[k])


@pytest.mark.parametrize("case", range(3))
def test_vertices_that_hang_on_one_seed(spark, case):
    rnd = random.Random(case)
    edges = [(rnd.randrange(60), rnd.randrange(60)) for _ in range(75)] + [(i, i + 1) for i in range(100, 120)] + [(3, 100), (115, 4)]
    seeds = [1, 2, 3, 4, 500]
    reached, expected = brute_bfs(edges, seeds), {(s, s) for s in seeds}
    for gone in seeds:
        left = brute_bfs([e for e in edges if gone not in e], [s for s in seeds if s != gone])
        expected |= {(v, gone) for v in reached.keys() - left.keys()}
    found = reached_by_one(spark.createDataFrame(edges, "src long, dst long"), spark.createDataFrame([(s,) for s in seeds], "vertex long"))
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)


def test_stopped_search_goes_on(spark, tmp_path):
    edges = graph(5)
    df = spark.createDataFrame(edges, "src long, dst long")
    seeds = spark.createDataFrame([(0,)], "vertex long")
    run = str(tmp_path / "run")
    for stop in (1, 2, 5):
        assert frontier_search(df, seeds, run_dir=run, stop_after_round=stop) is None
    # Later starts take edges and seeds from the folder.
    done = frontier_search(df.limit(0), seeds.limit(0), run_dir=run)
    assert {r.vertex: r.distance for r in done.collect()} == brute_bfs(edges, [0])


def test_long_chain_is_searched_to_its_end(spark):
    chain = spark.range(105).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    found = frontier_search(chain, spark.createDataFrame([(0,)], "vertex long"))
    assert {r.vertex: r.distance for r in found.collect()} == {v: v for v in range(106)}


def test_only_long_ways_are_followed_further(spark, tmp_path):
    run = RunFolder(spark, str(tmp_path))
    chain = [(v, v + 1) for v in range(100, 120)]
    edges = spark.createDataFrame([*chain, *[(1, v) for v in range(2, 90)]], "src bigint, dst bigint")
    starts = spark.createDataFrame([(1, 3), (100, 0)], "vertex bigint, distance int")
    found = {r["vertex"]: r["distance"] for r in finish_search(run, edges, starts, [], []).collect()}
    assert found == {v: 4 for v in range(2, 90)} | {v: v - 100 for v in range(101, 121)}
    assert run.read("ways/2").count() < len(chain)


def test_components_match_plain_ones(spark):
    rnd = random.Random(4)
    edges = [(k, rnd.randrange(60), rnd.randrange(60)) for k in "ab" for _ in range(35)] + [("a", i, i + 1) for i in range(100, 160)] + [("b", 99, 99)]
    lowest = {(k, v): v for k, *ends in edges for v in ends}
    for _ in range(len(edges)):
        for k, s, d in edges:
            lowest[k, s] = lowest[k, d] = min(lowest[k, s], lowest[k, d])
    found = connected_components(spark.createDataFrame(edges, "k string, src long, dst long"), ["k"]).collect()
    assert {(r.k, r.vertex): r.component for r in found} == lowest and len(found) == len(lowest)


def test_page_rank_is_within_its_error(spark):
    edges = graph(8) + [(3, 3)] * 5
    ids = sorted({v for e in edges for v in e})
    at, n = {v: i for i, v in enumerate(ids)}, len(ids)
    matrix = np.zeros((n, n))
    for s, d in edges:
        matrix[at[d], at[s]] += 1
    degrees = matrix.sum(axis=0)
    matrix = np.where(degrees > 0, matrix / np.maximum(degrees, 1), 1 / n)
    exact = np.linalg.solve(np.eye(n) - 0.85 * matrix, np.full(n, 0.15 / n))
    scores = {r.vertex: r.score for r in page_rank(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert max(abs(scores[v] / exact[at[v]] - 1) for v in ids) < 0.01 and len(scores) == n


def test_page_rank_stops_passing_on_small_amounts(spark):
    links = [(1, 2, 0.5), (2, 3, 0.001), (3, 1, 0.85)] + [(v, v, None) for v in (1, 2, 3)]
    amounts = spark.createDataFrame([(1, 1.0)], "vertex long, fresh double")
    after = page_rank_steps(amounts, spark.createDataFrame(links, "src long, dst long, share double"), [0.01] * 3).collect()
    assert {(r.vertex, r.value, r.fresh) for r in after} == {(1, 1.0, 0.0), (2, 0.5, 0.0)}
