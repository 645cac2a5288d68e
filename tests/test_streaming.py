"""Streaming jobs over a folder that grows between runs, with restarts."""

from __future__ import annotations

import random
from hubgraph.streaming import hub_changes as changes
from hubgraph.streaming.hub_changes import hub_changes_stream


def _write_part(spark, rows, folder, i):
    spark.createDataFrame(rows, "batch_no long, src long, dst long").write.parquet(f"{folder}/part={i}")


def _arcs(seed):
    rnd = random.Random(seed)
    rows = [(seed, rnd.randrange(25), rnd.randrange(25)) for _ in range(40)]
    return rows + [(seed, 3, None), (seed, 4, 4)]


def test_hub_changes_do_not_depend_on_arrival(spark, tmp_path):
    """Older load batches arrive after newer ones, and the stream is stopped in between."""
    parts = [(5, _arcs(5)), (2, _arcs(2)), (7, _arcs(7)), (2, _arcs(2)[:9]), (1, [(1, 30, 1)] * 9)]
    source, seen = str(tmp_path / "in"), []
    for i, (_, rows) in enumerate(parts):
        _write_part(spark, rows, source, i)
        seen += rows
        if i in (1, 4):
            found = hub_changes_stream(spark, source, str(tmp_path / "out"), str(tmp_path / "state"), k=3, files_per_batch=1)
            expected, before = set(), set()
            for b in sorted({r[0] for r in seen}):
                counts = {}
                for at, s, d in seen:
                    if at <= b and d is not None:
                        counts[s] = counts.get(s, 0) + 1
                hubs = set(sorted(counts, key=lambda v: (-counts[v], v))[:3])
                expected |= {(b, v, "enter") for v in hubs - before} | {(b, v, "leave") for v in before - hubs}
                before = hubs
            assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_newer_arcs_are_ranked_without_the_whole_history(spark, tmp_path, monkeypatch):
    """Of 200 earlier sources, only the top ones and those with new edges are ranked again."""
    ranked, source = [], str(tmp_path / "in")
    rank = changes.hub_changes
    monkeypatch.setattr(changes, "hub_changes", lambda edges, k: ranked.append(edges.count()) or rank(edges, k))
    _write_part(spark, [(1, v, 1) for v in range(200)] + [(1, v, 2) for v in (7, 8, 9)], source, 0)
    hub_changes_stream(spark, source, str(tmp_path / "out"), str(tmp_path / "state"), k=3)
    _write_part(spark, [(2, 50, 1)] * 3 + [(2, 60, 1)], source, 1)
    found = hub_changes_stream(spark, source, str(tmp_path / "out"), str(tmp_path / "state"), k=3)
    assert sorted(map(tuple, found.collect())) == [(1, 7, "enter"), (1, 8, "enter"), (1, 9, "enter"), (2, 9, "leave"), (2, 50, "enter")]
    assert ranked == [200, 7]
