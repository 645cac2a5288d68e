"""Breadth-first search over edge DataFrames, several hops in one Spark job.

A search state is a table of vertices with their distances. One hop joins the vertices found
last with their out-edges and keeps, for every vertex, its smallest distance; that one
aggregation removes repeats and vertices that were reached before. A Spark job chains one
hop, then two, four, eight, and eight from there on, whatever the size of the graph:

* Between jobs, edges that can't lead to a new vertex are dropped: those to reached vertices,
  and with them all from expanded ones. So a job need only carry the vertices found since.
* After seven rounds, most vertices still to be found can be reached by one edge only. Their
  chains are followed by doubling steps (``tree_routes``), so depth costs few jobs.
* All hops of a job read the same edges, so Spark shuffles or broadcasts them once for the job.
* The out-edges of a heavy source are dealt to several parts, and its row is copied to
  each of them, so that no task gets a tenth of a graph because one vertex is the source of it.
  At most ``HEAVY_SHARE`` sources can be heavy, so their list is broadcast.
* Every job writes what it found and the edges it left to a run folder. A lost executor or a
  restarted search goes on from there (``run_dir``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubgraph.operators.tree_routes import finish_search
from hubgraph.session import RunFolder, scratch_dir

#: Reported distances saturate at this value; the search itself is not cut.
DEFAULT_CAP = 100

#: Most hops that one Spark job makes; its plan grows with them.
MOST_HOPS = 8

#: Jobs of hops, seven rounds in all, before the rest is searched along single ways (see ``tree_routes``).
JOBS_OF_ROUNDS = 3

#: Useless edges are dropped after each of the first jobs and then after every so many.
CUT_EVERY = 4

#: A source is heavy if it has over this many edges and over one part in ``HEAVY_SHARE`` of all edges.
HEAVY_EDGES = 100_000
HEAVY_SHARE = 1000


def job_rounds(max_depth: int | None = None, most_hops: int = MOST_HOPS) -> Iterator[tuple[int, int]]:
    """The first and last round of each Spark job of a search."""
    first = 1
    for job in count():
        last = first + min(2**job, most_hops) - 1
        if max_depth is not None:
            if first > max_depth:
                return
            last = min(last, max_depth)
        yield first, last
        first = last + 1


def clean_edges(edges: DataFrame, keys: Sequence[str] = (), reverse: bool = False) -> DataFrame:
    """``keys..., src, dst`` without nulls, turned round for a search against the edges' direction."""
    src, dst = ("dst", "src") if reverse else ("src", "dst")
    return edges.select(*keys, F.col(src).cast("bigint").alias("src"), F.col(dst).cast("bigint").alias("dst")).dropna()


def heavy_parts(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``keys..., vertex, parts`` for the sources whose out-edges are dealt to several parts."""
    share = max(HEAVY_EDGES, edges.count() // HEAVY_SHARE)
    degrees = edges.groupBy(*keys, F.col("src").alias("vertex")).agg(F.count("*").alias("_n"))
    heavy = degrees.where(F.col("_n") > share).select(*keys, "vertex", F.ceil(F.col("_n") / share).cast("int").alias("parts"))
    return heavy.checkpoint()


def lay_out(edges: DataFrame, heavy: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``keys..., src, part, dst, dst_parts``: each edge's part of its source, and the parts of its destination."""
    heavy = F.broadcast(heavy)
    sources = heavy.select(*keys, F.col("vertex").alias("src"), F.col("parts").alias("_parts"))
    ends = heavy.select(*keys, F.col("vertex").alias("dst"), F.col("parts").alias("dst_parts"))
    return edges.join(sources, [*keys, "src"], "left").join(ends, [*keys, "dst"], "left").select(
        *keys,
        "src",
        F.pmod(F.xxhash64("dst"), F.coalesce("_parts", F.lit(1))).cast("int").alias("part"),
        "dst",
        F.coalesce("dst_parts", F.lit(1)).alias("dst_parts"),
    )


def in_parts(vertices: DataFrame, heavy: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The rows of ``vertices`` with a ``part``, those of heavy sources once for each part."""
    parts = F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)
    return vertices.join(F.broadcast(heavy), [*keys, "vertex"], "left").withColumn("part", F.explode(parts)).drop("parts")


def hop_sql(state: str, keys: Sequence[str], active: str, own: dict[str, str], passed: dict[str, str], kept: dict[str, str], edge_keys: bool = True) -> str:
    """One hop from the table ``state`` over ``{edges}``, as a query.

    Every row of the state comes back with the columns ``own``, and every edge that leaves an
    ``active`` row (``s``) gives a row with the columns ``passed`` for its end. ``kept`` says
    how the rows of a vertex are aggregated. Unless ``edge_keys``, all keys share the edges. The text is the same for every round, so
    Spark compiles it once.
    """
    group = ", ".join([*keys, "vertex"])
    same = "".join(f" AND s.{k} = e.{k}" for k in keys) if edge_keys else ""
    here = ", ".join(["s.vertex AS vertex", "s.part AS first_part", "s.part AS last_part", *(f"{v} AS {k}" for k, v in own.items())])
    there = ", ".join(["e.dst AS vertex", "0 AS first_part", "e.dst_parts - 1 AS last_part", *(f"{passed[k]} AS {k}" for k in own)])
    return f"""
        SELECT {group}, part, {", ".join(f"{v} AS {k}" for k, v in kept.items())} FROM (
            SELECT *, explode(sequence(first_part, last_part)) AS part FROM (
                SELECT {"".join(f"s.{k}, " for k in keys)} inline(array(struct({here}), struct({there})))
                FROM {state} s LEFT JOIN {{edges}} e ON s.vertex = e.src AND s.part = e.part AND {active}{same})
            WHERE vertex IS NOT NULL)
        GROUP BY {group}, part"""


def hops(state: DataFrame, edges: DataFrame, rounds: int, keys: Sequence[str] = (), label: str | None = None) -> DataFrame:
    """The vertices of ``state``, and those that ``rounds`` further hops reach, with their distances.

    A new vertex takes the smallest label among the vertices it was reached from.
    """
    own = {"distance": "s.distance", "is_new": "0"}
    passed = {"distance": "s.distance + 1", "is_new": "1"}
    kept = {"distance": "min(distance)", "is_new": "min(is_new)"}
    if label:
        own[label] = passed[label] = f"s.{label}"
        kept[label] = f"coalesce(min(CASE WHEN is_new = 0 THEN {label} END), min({label}))"
    tables = ["state0 AS (SELECT *, 1 AS is_new FROM {state})"]
    tables += [f"state{i + 1} AS ({hop_sql(f'state{i}', keys, 's.is_new = 1', own, passed, kept)})" for i in range(rounds)]
    return edges.sparkSession.sql(f"WITH {', '.join(tables)} SELECT * FROM state{rounds}", state=state, edges=edges).drop("is_new")


def useful_edges(edges: DataFrame, reached: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The edges that end at no ``reached`` vertex. Those from expanded vertices all do."""
    ends = reached.where("part = 0").select(*keys, F.col("vertex").alias("dst"))
    return edges.join(ends, [*keys, "dst"], "left_anti").select(edges.columns)


def edges_from(edges: DataFrame, state: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The edges that leave the vertices of ``state``. If these are few, they are sent to the edges, which stay where they are."""
    sources = state.select(*keys, F.col("vertex").alias("src"), "part")
    return edges.join(sources, [*keys, "src", "part"], "left_semi").select(edges.columns)


def start_state(seeds: DataFrame, keys: Sequence[str] = (), label: str | None = None) -> DataFrame:
    """Each seed once at distance 0, with its smallest label."""
    labels = [F.col(label).cast("bigint").alias(label)] if label else []
    given = seeds.select(*keys, F.col("vertex").cast("bigint").alias("vertex"), *labels).dropna(subset=[*keys, "vertex"])
    once = given.groupBy(*keys, "vertex").agg(F.min(label).alias(label)) if label else given.distinct()
    return once.withColumn("distance", F.lit(0))


def frontier_search(
    edges: DataFrame,
    seeds: DataFrame,
    *,
    keys: Sequence[str] = (),
    label: str | None = None,
    max_depth: int | None = None,
    reverse: bool = False,
    run_dir: str | None = None,
    stop_after_round: int | None = None,
    after_round: Callable[[int, DataFrame], bool] | None = None,
) -> DataFrame | None:
    """Fewest hops from the nearest seed for every reachable vertex, uncapped.

    ``edges`` has ``src`` and ``dst``; ``seeds`` has ``vertex`` (and ``label`` when given).
    With ``keys``, every key is a graph of its own, and edges and seeds carry the keys too.
    With ``label``, each reached vertex takes the smallest label among its nearest seeds.
    ``max_depth`` stops after that many hops, and ``reverse`` follows edges from
    destination to source.

    A search with a ``run_dir`` may be stopped at any time. Called again with the same
    folder, it goes on from the last finished job with the seeds and edges of the first
    call. ``stop_after_round`` stops it on purpose, at the end of the job that makes that
    round; unless the search is done by then, it returns None.

    With ``after_round`` every round is a job of its own. Once it is saved, the function gets
    the round's number and the vertices found in it, and says whether to go on.

    Returns ``keys..., vertex, [label], distance`` with one row per reached vertex (per
    key). Seeds are at 0 even when no edge mentions them.
    """
    spark, keys = edges.sparkSession, list(keys)
    run = RunFolder(spark, run_dir or scratch_dir(spark, "search"))
    columns = [*keys, "vertex", *([label] if label else []), "distance"]
    kept, frontier = run.read("edges/through=0"), run.read("found/through=0")
    if kept is None or frontier is None:
        whole = clean_edges(edges, keys, reverse)
        heavy = heavy_parts(whole, keys)
        frontier = run.write(in_parts(start_state(seeds, keys, label), heavy, keys).select(*columns, "part"), "found/through=0")
        kept = run.write(lay_out(whole, heavy, keys), "edges/through=0")
    state, written = frontier, ["found/through=0"]
    for job, (first, last) in enumerate(job_rounds(max_depth, 1 if after_round else MOST_HOPS)):
        found = run.read(name := f"found/through={last}")
        if found is None:
            # One hop only needs the edges of the vertices it starts from.
            near = edges_from(kept, state, keys) if first == last else kept
            reached = hops(state, near, last - first + 1, keys, label).where(F.col("distance") >= first)
            found = run.write(reached.select(*columns, "part"), name)
        written.append(name)
        if after_round and not after_round(last, found):
            break
        if last == max_depth or (not after_round and found.where(F.col("distance") == last).isEmpty()):
            break
        state = state.unionByName(found)
        if job < CUT_EVERY or job % CUT_EVERY == 0:
            left = run.read(name := f"edges/through={last}")
            if left is None:
                left = run.write(useful_edges(kept, state, keys), name)
            if not after_round and left.isEmpty():
                break
            kept, state = left, found.where(F.col("distance") == last)
        if stop_after_round is not None and last >= stop_after_round:
            return None
        if job + 1 == JOBS_OF_ROUNDS and not after_round:
            if run.read("found/rest") is None:
                rest = finish_search(RunFolder(spark, f"{run.path}/rest"), kept, state.where("part = 0"), keys, [label] if label else [])
                within = F.lit(True) if max_depth is None else F.col("distance") <= max_depth
                run.write(rest.where(within).select(*columns, F.lit(0).alias("part")), "found/rest")
            written.append("found/rest")
            break
    return run.read_all(written, frontier.schema).where("part = 0").select(columns)


def rounds_found(distances: DataFrame) -> DataFrame:
    """``round_no, reached``: how many vertices each round of a search found."""
    return distances.groupBy(F.col("distance").alias("round_no")).agg(F.count("*").alias("reached"))
