"""Jobs over the ``arcs`` edge table, each a function of ``(spark, tables_dir)``.

The edges of ``arcs`` are its rows with a destination; repeated rows and
self-loops are separate edges. Hubs are the 20 sources of greatest out-degree,
ties toward the smaller id. Every job reads whole tables and returns a
DataFrame; jobs that save files write them under the session's checkpoint
folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hubgraph.operators import degree as deg
from hubgraph.operators.hub_history import hub_changes
from hubgraph.operators import sketches
from hubgraph.operators import traversal as trav
from hubgraph.operators.numbering import number_file_lines, number_sorted_rows
from hubgraph.operators.page_rank import page_rank as rank_pages
from hubgraph.operators.reach_masks import keyed_search
from hubgraph.operators.search import DEFAULT_CAP, frontier_search
from hubgraph.session import scratch_dir
from hubgraph.sources.tables import load_edges, read_table
from hubgraph.sources.text import read_vertex_values, write_vertex_values

HUB_COUNT = 20

# Load batch b covers the 12 hours starting at this instant plus (b - 1) * 12 h.
FIRST_BATCH_START = "2026-03-01 00:00:00"
BATCH_HOURS = 12


def _metrics_row(parts: list[DataFrame]) -> DataFrame:
    """Combine one-row tables with columns of their own into a single row."""
    metrics = parts[0]
    for p in parts[1:]:
        metrics = metrics.unionByName(p, allowMissingColumns=True)
    return metrics.agg(*[F.max(n).alias(n) for n in metrics.columns])


def _metric(df: DataFrame, **values: Column) -> DataFrame:
    """One row of figures, all from a single pass over ``df``."""
    return df.agg(*[value.alias(name) for name, value in values.items()])


def hub_seeds(edges: DataFrame, k: int = HUB_COUNT) -> DataFrame:
    return deg.hubs(edges, k).select("vertex")


def hub_distances(edges: DataFrame, cap: int | None = DEFAULT_CAP) -> DataFrame:
    """``vertex, distance`` from the nearest hub; ``cap=None`` keeps true hop counts."""
    return trav.multi_source_bfs(edges, hub_seeds(edges), cap)


# -- degrees and shape --------------------------------------------------------


def out_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source's outgoing edge count."""
    return deg.out_degree(load_edges(spark, tables_dir))


def top_out_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 sources of greatest out-degree, exactly min(20, sources) rows."""
    return deg.hubs(load_edges(spark, tables_dir), HUB_COUNT)


def degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many sources have each out-degree value."""
    return deg.degree_distribution(deg.out_degree(load_edges(spark, tables_dir)))


def out_degree_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-degree of each source within each load batch."""
    arcs = read_table(spark, tables_dir, "arcs").where(F.col("dst").isNotNull())
    return arcs.groupBy("batch_no", F.col("src").alias("vertex")).agg(
        F.count(F.lit(1)).alias("out_degree")
    )


def repeated_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directed pairs joined by more than one edge, with their copy counts."""
    edges = load_edges(spark, tables_dir)
    return (
        edges.groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def sink_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices that are some edge's destination and no edge's source."""
    edges = load_edges(spark, tables_dir)
    sources = edges.select(F.col("src").alias("vertex")).distinct()
    return edges.select(F.col("dst").alias("vertex")).distinct().join(sources, "vertex", "left_anti")


def graph_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of size and shape figures for the arcs graph."""
    arcs = read_table(spark, tables_dir, "arcs").select("src", "dst")
    edges = arcs.where(F.col("dst").isNotNull())
    # Pairs, vertices and sources are counted apart, so that no task holds more than one of these tables.
    pairs = edges.distinct()
    per_src = deg.out_degree(edges)
    ids = edges.select(F.explode(F.array("src", "dst")).alias("v")).distinct()
    parts = [
        _metric(arcs, edges=F.count("dst"), null_dst_rows=F.count_if(F.col("dst").isNull()), self_loops=F.count_if(F.col("src") == F.col("dst"))),
        _metric(ids, vertices=F.count("*")),
        _metric(per_src, sources=F.count("*"), max_out_degree=F.max("out_degree")),
        _metric(pairs, pairs=F.count("*")),
    ]
    return _metrics_row(parts).fillna(0).select(
        "edges",
        "null_dst_rows",
        "vertices",
        "sources",
        (F.col("vertices") - F.col("sources")).alias("sinks"),
        "self_loops",
        (F.col("edges") - F.col("pairs")).alias("duplicate_surplus"),
        "max_out_degree",
    )


def late_arc_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load batch: rows, rows without a time, rows seen before the batch window, worst lateness."""
    arcs = read_table(spark, tables_dir, "arcs").select("batch_no", "seen_at")
    start_us = F.unix_micros(F.to_timestamp(F.lit(f"{FIRST_BATCH_START}+00:00"))) + (
        F.col("batch_no").cast("bigint") - 1
    ) * F.lit(BATCH_HOURS * 3600 * 1_000_000)
    seen_us = F.unix_micros(F.col("seen_at"))
    late = seen_us < start_us
    return arcs.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("seen_at").isNull()).alias("null_seen"),
        F.count_if(late).alias("late_rows"),
        F.max(F.when(late, F.floor((start_us - seen_us) / F.lit(1_000_000)))).cast("bigint").alias(
            "max_late_seconds"
        ),
    )


def hub_cut_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sources tied at the last hub's out-degree, and whether the tie-break chose each."""
    degrees = deg.out_degree(load_edges(spark, tables_dir))
    hubs = deg.top_k_vertices(degrees, HUB_COUNT)
    cut = hubs.agg(F.min("out_degree").alias("out_degree"))
    tied = degrees.join(F.broadcast(cut), "out_degree")
    chosen = hubs.select("vertex", F.lit(True).alias("selected"))
    return tied.join(F.broadcast(chosen), "vertex", "left").select(
        "vertex", "out_degree", F.coalesce(F.col("selected"), F.lit(False)).alias("selected")
    )


# -- hub searches -------------------------------------------------------------


def hub_bfs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance from the nearest hub for every reached vertex (capped at 100).

    The distances are also saved, ascending by distance, as headerless
    ``vertex<TAB>distance`` text; the rows returned are read back from it.
    """
    edges = load_edges(spark, tables_dir)
    path = scratch_dir(spark, "hub-distances")
    write_vertex_values(
        hub_distances(edges),
        path,
        value_col="distance",
        order_by=[F.col("distance").asc(), F.col("vertex").asc()],
    )
    return read_vertex_values(spark, path, "distance").select(
        "vertex", F.col("distance").cast("int").alias("distance")
    )


def uncapped_hub_bfs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True fewest hops from the nearest hub, without the 100 cap."""
    return hub_distances(load_edges(spark, tables_dir), cap=None)


def sort_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hub distances in ascending distance order, numbered in that order."""
    dist = hub_distances(load_edges(spark, tables_dir))
    return number_sorted_rows(dist, [F.col("distance").asc(), F.col("vertex").asc()]).select(
        "row_no", "vertex", "distance"
    )


def distance_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reached vertices per reported distance from the hubs."""
    dist = hub_distances(load_edges(spark, tables_dir))
    return dist.groupBy("distance").agg(F.count(F.lit(1)).alias("vertices"))


def reached_degree_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distance from the hubs: vertices, how many are sources, their outgoing edges."""
    edges = load_edges(spark, tables_dir)
    dist = hub_distances(edges)
    degrees = deg.out_degree(edges)
    return (
        dist.join(degrees, "vertex", "left")
        .groupBy("distance")
        .agg(
            F.count(F.lit(1)).alias("vertices"),
            F.count("out_degree").alias("sources"),
            F.coalesce(F.sum("out_degree"), F.lit(0)).cast("bigint").alias("out_edges"),
        )
    )


def unreached_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sources no hub reaches, with their out-degrees."""
    edges = load_edges(spark, tables_dir)
    reached = hub_distances(edges, cap=None).select("vertex")
    return deg.out_degree(edges).join(reached, "vertex", "left_anti")


def bounded_hop_reach(spark: SparkSession, tables_dir: str, hops: int = 3) -> DataFrame:
    """Vertices within ``hops`` of the hubs, with their distances; the search stops there."""
    edges = load_edges(spark, tables_dir)
    return frontier_search(edges, hub_seeds(edges), max_depth=hops)


def bfs_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sources a hub search has not reached as each round starts, to the stopping round."""
    edges = load_edges(spark, tables_dir)
    return trav.bfs_progress(edges, hub_seeds(edges))


def round_state_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every round's raw search state from the hubs, a vertex possibly repeated."""
    edges = load_edges(spark, tables_dir)
    dist = frontier_search(edges, hub_seeds(edges))
    rounds = trav.last_round(trav.bfs_progress_from(edges, dist))
    return trav.round_states(edges, dist, rounds)


def nearest_hub_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reached vertex's nearest hub (smaller id on ties) and its hop count."""
    edges = load_edges(spark, tables_dir)
    return trav.nearest_seed(edges, hub_seeds(edges), label="hub").select("vertex", "hub", "distance")


def reverse_hub_bfs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every vertex that can reach a hub, its fewest hops to one (capped at 100)."""
    edges = load_edges(spark, tables_dir)
    found = frontier_search(edges, hub_seeds(edges), reverse=True)
    return found.select("vertex", F.least(F.col("distance"), F.lit(DEFAULT_CAP)).alias("distance"))


def hub_to_hub_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fewest hops from each hub to every other hub it reaches."""
    edges = load_edges(spark, tables_dir)
    hubs = hub_seeds(edges).checkpoint()
    found = keyed_search(edges, hubs.select(F.col("vertex").alias("from_hub"), "vertex"), "from_hub", only=hubs)
    return found.where(F.col("from_hub") != F.col("vertex")).select("from_hub", F.col("vertex").alias("to_hub"), F.col("distance").alias("hops"))


def hub_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every vertex the hubs reach, the one before it on a shortest route from the nearest hub."""
    edges = load_edges(spark, tables_dir)
    return trav.routes(edges, hub_distances(edges, cap=None))


def page_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vertex's PageRank over all edges, within 1% of the exact score."""
    return rank_pages(load_edges(spark, tables_dir))


def hub_outage_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each hub, how many vertices and sources no other hub could reach without it."""
    edges = load_edges(spark, tables_dir)
    hubs = hub_seeds(edges).checkpoint()
    lost = trav.reached_by_one(edges, hubs, "hub").join(hubs, "vertex", "left_anti")
    sources = edges.select(F.col("src").alias("vertex"), F.lit(True).alias("is_source")).distinct()
    counts = lost.join(sources, "vertex", "left").groupBy("hub").agg(
        F.count("*").alias("lost_vertices"), F.count("is_source").alias("lost_sources")
    )
    none = F.lit(0).cast("bigint")
    return hubs.select(F.col("vertex").alias("hub")).join(counts, "hub", "left").select(
        "hub", F.coalesce("lost_vertices", none).alias("lost_vertices"), F.coalesce("lost_sources", none).alias("lost_sources")
    )


#: Hub counts compared by ``hub_reach_by_k``.
REACH_KS = (1, 2, 5, 10, 20, 50)


def hub_reach_by_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage of a hub search as the number of hubs k grows."""
    edges = load_edges(spark, tables_dir)
    degrees = deg.out_degree(edges)
    top = deg.top_k_vertices(degrees, max(REACH_KS)).checkpoint()
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("out_degree"), "vertex"))
    )
    ks = F.array(*[F.lit(k) for k in REACH_KS])
    seeds = ranked.select(
        F.explode(F.filter(ks, lambda k: k >= F.col("rank"))).alias("k"), "vertex"
    )
    found = keyed_search(edges, seeds, "k")
    sources = degrees.select("vertex")
    reached_sources = found.join(sources, "vertex").groupBy("k").agg(
        F.count(F.lit(1)).alias("reached_sources")
    )
    total = sources.count()
    summary = found.groupBy("k").agg(
        F.count(F.lit(1)).alias("reached"), F.max("distance").alias("max_distance")
    )
    return summary.join(reached_sources, "k", "left").select(
        F.col("k").cast("int"),
        F.col("reached").cast("bigint"),
        F.col("max_distance").cast("int"),
        (F.lit(total) - F.coalesce(F.col("reached_sources"), F.lit(0)))
        .cast("bigint")
        .alias("unreached_sources"),
    )


def write_vertex_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the out-degrees as one ordered ``vertex<TAB>out_degree`` file; return its lines."""
    degrees = deg.out_degree(load_edges(spark, tables_dir))
    path = scratch_dir(spark, "out-degrees")
    write_vertex_values(
        degrees,
        path,
        value_col="out_degree",
        order_by=[F.col("out_degree").desc(), F.col("vertex").asc()],
        single_file=True,
    )
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    return number_file_lines(lines).select("row_no", "line")


# -- estimates ----------------------------------------------------------------


def approx_distinct_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of the number of distinct sources."""
    return sketches.approx_distinct(load_edges(spark, tables_dir), ["src"], "sources_estimate")


def approx_distinct_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of the number of distinct vertices, sources and sinks."""
    return sketches.approx_distinct(load_edges(spark, tables_dir), ["src", "dst"], "vertices_estimate")


def approx_degree_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of out-degree over sources."""
    degrees = deg.out_degree(load_edges(spark, tables_dir))
    return sketches.approx_quantiles(degrees, "out_degree", (0.5, 0.9, 0.99))


def approx_top_hubs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The heaviest 20 sources from a mergeable heavy-hitter summary, with estimated degrees."""
    return sketches.heavy_sources(load_edges(spark, tables_dir), HUB_COUNT)


def approx_hop_reach(spark: SparkSession, tables_dir: str, max_hops: int = 10) -> DataFrame:
    """Vertices within h hops of the hubs for h = 0..10, from a search that stops at 10 hops.

    The counts are exact, which is within any estimate's error bound.
    """
    edges = load_edges(spark, tables_dir)
    found = frontier_search(edges, hub_seeds(edges), max_depth=max_hops)
    per_hop = found.groupBy("distance").agg(F.count(F.lit(1)).alias("n"))
    hs = spark.range(0, max_hops + 1).select(F.col("id").cast("int").alias("h"))
    return (
        hs.join(per_hop, hs["h"] == per_hop["distance"], "left")
        .select(
            "h",
            F.sum(F.coalesce(F.col("n"), F.lit(0)))
            .over(Window.orderBy("h"))
            .cast("bigint")
            .alias("reach_estimate"),
        )
    )


def approx_hub_coverage_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of all vertices that the hubs reach (counted exactly)."""
    edges = load_edges(spark, tables_dir)
    reached = hub_distances(edges, cap=None)
    ids = edges.select(F.explode(F.array("src", "dst")).alias("vertex")).distinct()
    parts = [
        _metric(reached.join(ids, "vertex"), reached=F.count(F.lit(1))),
        _metric(ids, vertices=F.count(F.lit(1))),
    ]
    return _metrics_row(parts).select((F.col("reached") / F.col("vertices")).alias("reached_share"))


def hub_changes_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After each load batch, the vertices entering or leaving the top 20 sources so far."""
    arcs = read_table(spark, tables_dir, "arcs").where(F.col("dst").isNotNull())
    return hub_changes(arcs.select("batch_no", "src"), HUB_COUNT)


# -- reference SQL (DuckDB, over views named after the tables) ----------------

_EDGES_SQL = "edges AS (SELECT src, dst FROM arcs WHERE dst IS NOT NULL)"
_HUBS_SQL = (
    "deg AS (SELECT src AS vertex, COUNT(*) AS out_degree FROM edges GROUP BY src), "
    "hubs AS (SELECT vertex FROM deg ORDER BY out_degree DESC, vertex LIMIT 20)"
)
# Exact breadth-first distances from the hubs: each step keeps only vertices
# no earlier step reached.
_HUB_SEARCH_SQL = (
    "bfs(vertex, distance) USING KEY (vertex) AS ("
    " SELECT vertex, 0 FROM hubs"
    " UNION"
    " SELECT DISTINCT e.dst, b.distance + 1 FROM bfs b JOIN edges e ON e.src = b.vertex"
    " WHERE e.dst NOT IN (SELECT vertex FROM recurring.bfs))"
)
_SEARCH_PREFIX = f"WITH RECURSIVE {_EDGES_SQL}, {_HUBS_SQL}, {_HUB_SEARCH_SQL}"

OUT_DEGREE_SQL = f"WITH {_EDGES_SQL} SELECT src AS vertex, COUNT(*) AS out_degree FROM edges GROUP BY src"

TOP_OUT_DEGREE_SQL = (
    f"WITH {_EDGES_SQL} SELECT src AS vertex, COUNT(*) AS out_degree FROM edges "
    "GROUP BY src ORDER BY out_degree DESC, vertex LIMIT 20"
)

DEGREE_DISTRIBUTION_SQL = (
    f"WITH {_EDGES_SQL}, d AS (SELECT src, COUNT(*) AS out_degree FROM edges GROUP BY src) "
    "SELECT out_degree, COUNT(*) AS sources FROM d GROUP BY out_degree"
)

OUT_DEGREE_BY_BATCH_SQL = (
    "SELECT batch_no, src AS vertex, COUNT(*) AS out_degree FROM arcs "
    "WHERE dst IS NOT NULL GROUP BY batch_no, src"
)

REPEATED_EDGES_SQL = (
    f"WITH {_EDGES_SQL} SELECT src, dst, COUNT(*) AS copies FROM edges "
    "GROUP BY src, dst HAVING COUNT(*) > 1"
)

SINK_VERTICES_SQL = (
    f"WITH {_EDGES_SQL} SELECT DISTINCT dst AS vertex FROM edges "
    "WHERE dst NOT IN (SELECT src FROM edges)"
)

GRAPH_PROFILE_SQL = (
    f"WITH {_EDGES_SQL}, ids AS (SELECT src AS v FROM edges UNION SELECT dst FROM edges), "
    "d AS (SELECT src, COUNT(*) AS n FROM edges GROUP BY src) SELECT "
    "(SELECT COUNT(*) FROM edges) AS edges, "
    "(SELECT COUNT(*) FROM arcs WHERE dst IS NULL) AS null_dst_rows, "
    "(SELECT COUNT(*) FROM ids) AS vertices, "
    "(SELECT COUNT(*) FROM d) AS sources, "
    "(SELECT COUNT(*) FROM ids) - (SELECT COUNT(*) FROM d) AS sinks, "
    "(SELECT COUNT(*) FROM edges WHERE src = dst) AS self_loops, "
    "(SELECT COUNT(*) FROM edges) - (SELECT COUNT(*) FROM (SELECT DISTINCT src, dst FROM edges)) "
    "AS duplicate_surplus, "
    "(SELECT COALESCE(MAX(n), 0) FROM d) AS max_out_degree"
)

HUB_CUT_TIES_SQL = (
    f"WITH {_EDGES_SQL}, {_HUBS_SQL}, "
    "cut AS (SELECT MIN(d.out_degree) AS c FROM deg d JOIN hubs h USING (vertex)) "
    "SELECT d.vertex, d.out_degree, d.vertex IN (SELECT vertex FROM hubs) AS selected "
    "FROM deg d, cut WHERE d.out_degree = cut.c"
)

HUB_BFS_SQL = f"{_SEARCH_PREFIX} SELECT vertex, LEAST(distance, 100) AS distance FROM bfs"

UNCAPPED_HUB_BFS_SQL = f"{_SEARCH_PREFIX} SELECT vertex, distance FROM bfs"

DISTANCE_HISTOGRAM_SQL = (
    f"{_SEARCH_PREFIX} SELECT LEAST(distance, 100) AS distance, COUNT(*) AS vertices "
    "FROM bfs GROUP BY 1"
)

BOUNDED_HOP_REACH_SQL = f"{_SEARCH_PREFIX} SELECT vertex, distance FROM bfs WHERE distance <= 3"

UNREACHED_SOURCES_SQL = (
    f"{_SEARCH_PREFIX} SELECT vertex, out_degree FROM deg "
    "WHERE vertex NOT IN (SELECT vertex FROM bfs)"
)

REACHED_DEGREE_PROFILE_SQL = (
    f"{_SEARCH_PREFIX} SELECT LEAST(b.distance, 100) AS distance, COUNT(*) AS vertices, "
    "COUNT(d.out_degree) AS sources, COALESCE(SUM(d.out_degree), 0) AS out_edges "
    "FROM bfs b LEFT JOIN deg d USING (vertex) GROUP BY 1"
)

# Every candidate edge is looked up at both ends; hubs keep no predecessor.
HUB_ROUTES_SQL = (
    f"{_SEARCH_PREFIX}, before AS (SELECT e.dst AS vertex, MIN(e.src) AS previous FROM edges e "
    "JOIN bfs a ON a.vertex = e.src JOIN bfs b ON b.vertex = e.dst AND b.distance = a.distance + 1 GROUP BY e.dst) "
    "SELECT b.vertex, p.previous, b.distance FROM bfs b LEFT JOIN before p ON p.vertex = b.vertex"
)

# A separate reachability search for every removed hub, and one without removal (-1 is no vertex).
HUB_OUTAGE_IMPACT_SQL = (
    f"WITH RECURSIVE {_EDGES_SQL}, {_HUBS_SQL}, "
    "gone AS (SELECT vertex AS hub FROM hubs UNION ALL SELECT NULL), "
    "reach(hub, vertex) USING KEY (hub, vertex) AS ("
    " SELECT g.hub, h.vertex FROM gone g JOIN hubs h ON h.vertex IS DISTINCT FROM g.hub"
    " UNION"
    " SELECT DISTINCT r.hub, e.dst FROM reach r JOIN edges e ON e.src = r.vertex WHERE e.dst IS DISTINCT FROM r.hub"
    " AND NOT EXISTS (SELECT 1 FROM recurring.reach o WHERE o.hub IS NOT DISTINCT FROM r.hub AND o.vertex = e.dst)), "
    "lost AS (SELECT h.vertex AS hub, a.vertex FROM hubs h JOIN reach a ON a.hub IS NULL AND a.vertex <> h.vertex "
    "ANTI JOIN reach r ON r.hub = h.vertex AND r.vertex = a.vertex) "
    "SELECT h.vertex AS hub, COUNT(l.vertex) AS lost_vertices, COUNT(l.vertex) FILTER (WHERE l.vertex IN (SELECT vertex FROM deg)) "
    "AS lost_sources FROM hubs h LEFT JOIN lost l ON l.hub = h.vertex GROUP BY h.vertex"
)

HUB_REACH_BY_K_SQL = (
    f"WITH RECURSIVE {_EDGES_SQL}, "
    "deg AS (SELECT src AS vertex, COUNT(*) AS out_degree FROM edges GROUP BY src), "
    "ranked AS (SELECT vertex, ROW_NUMBER() OVER (ORDER BY out_degree DESC, vertex) AS rk FROM deg), "
    "ks AS (SELECT unnest([1, 2, 5, 10, 20, 50]) AS k), "
    "seeds AS (SELECT k, vertex FROM ks JOIN ranked ON rk <= k), "
    "bfs(k, vertex, distance) USING KEY (k, vertex) AS ("
    " SELECT k, vertex, 0 FROM seeds"
    " UNION"
    " SELECT DISTINCT b.k, e.dst, b.distance + 1 FROM bfs b JOIN edges e ON e.src = b.vertex"
    " WHERE NOT EXISTS (SELECT 1 FROM recurring.bfs r WHERE r.k = b.k AND r.vertex = e.dst)) "
    "SELECT CAST(k AS INT) AS k, COUNT(*) AS reached, CAST(MAX(distance) AS INT) AS max_distance, "
    "(SELECT COUNT(*) FROM deg) - COUNT(*) FILTER (WHERE vertex IN (SELECT vertex FROM deg)) "
    "AS unreached_sources FROM bfs GROUP BY k"
)

# Brute force: the top 20 recounted from scratch for every present batch.
HUB_CHANGES_BY_BATCH_SQL = (
    "WITH e AS (SELECT batch_no, src FROM arcs WHERE dst IS NOT NULL), "
    "b AS (SELECT DISTINCT batch_no FROM e), "
    "per AS (SELECT batch_no, src, COUNT(*) AS c FROM e GROUP BY batch_no, src), "
    "cum AS (SELECT b.batch_no, p.src AS vertex, SUM(p.c) AS d FROM b JOIN per p ON p.batch_no <= b.batch_no "
    "GROUP BY b.batch_no, p.src), "
    "ranked AS (SELECT batch_no, vertex, ROW_NUMBER() OVER (PARTITION BY batch_no ORDER BY d DESC, vertex) AS rk "
    "FROM cum), "
    "hubs AS (SELECT batch_no, vertex FROM ranked WHERE rk <= 20), "
    "prev AS (SELECT batch_no, LAG(batch_no) OVER (ORDER BY batch_no) AS pb FROM b), "
    "cur AS (SELECT p.batch_no, h.vertex FROM prev p JOIN hubs h USING (batch_no)), "
    "old AS (SELECT p.batch_no, h.vertex FROM prev p JOIN hubs h ON h.batch_no = p.pb) "
    "SELECT CAST(batch_no AS INT), vertex, 'enter' AS change FROM (SELECT * FROM cur EXCEPT SELECT * FROM old) "
    "UNION ALL SELECT CAST(batch_no AS INT), vertex, 'leave' FROM (SELECT * FROM old EXCEPT SELECT * FROM cur)"
)
