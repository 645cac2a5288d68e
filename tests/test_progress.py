"""Progress series and round states against a direct simulation of the round loop."""

from __future__ import annotations

from collections import Counter

from hubgraph.operators import traversal as trav
from hubgraph.operators.search import frontier_search

# A made-up graph: a repeated edge, a self-loop, a chain and a source no seed reaches.
EDGES = [(1, 2), (1, 2), (2, 3), (3, 3), (3, 4), (4, 5), (5, 6), (9, 1), (2, 7)]
SEEDS = [1]
CAP = 3


def simulate(edges, seeds, cap):
    """The round loop as stated: states of (vertex, distance) rows, and the stopping round."""
    sources = {s for s, _ in edges}
    states = [[(s, 0) for s in seeds]]
    counts = [0]
    while True:
        prev = states[-1]
        present = {v for v, _ in prev}
        c = len(sources - present)
        r = len(states)
        best = {}
        for v, d in prev:
            best[v] = min(best.get(v, d), d)
        state = [(v, min(d, cap)) for v, d in best.items()]
        state += [(d, r) for s, d in edges if s in present]
        if c == 0 or c == counts[-1]:
            counts.append(c)
            return states + [state], counts[1:]
        counts.append(c)
        states.append(state)


def test_progress_and_states_match_simulation(spark):
    states, counts = simulate(EDGES, SEEDS, CAP)
    edges = spark.createDataFrame(EDGES, "src long, dst long")
    dist = frontier_search(edges, spark.createDataFrame([(s,) for s in SEEDS], "vertex long"))
    progress = trav.bfs_progress_from(edges, dist)
    assert [(r.round_no, r.unreached_sources) for r in progress.orderBy("round_no").collect()] == [
        (i + 1, c) for i, c in enumerate(counts)
    ]
    last = trav.last_round(progress)
    got = trav.round_states(edges, dist, last, cap=CAP).collect()
    want = Counter((r, v, d) for r, state in enumerate(states) for v, d in state)
    assert Counter((x.round_no, x.vertex, x.distance) for x in got) == want
