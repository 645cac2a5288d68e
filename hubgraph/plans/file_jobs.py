"""Jobs over raw edge-file lines (``edge_lines``) and saved result lines (``value_lines``).

Each edge file is its own graph. Lines delivered twice share ``file_name`` and
``line_no`` and are identical, so each such line counts once. The ranking job
(``rank_hubs_job``) and the search job (``hub_search_job``) reproduce the two
command-line programs: k comes from the file name (2 for ``case1`` or
``edges.txt``, 20 for ``case2`` or ``case3``), and their outputs are saved as
headerless tab-separated text.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hubgraph.functions.parsing import edge_src_dst, k_from_file_name
from hubgraph.operators import degree as deg
from hubgraph.operators import traversal as trav
from hubgraph.operators.components import connected_components
from hubgraph.operators.search import DEFAULT_CAP, frontier_search
from hubgraph.session import RunFolder, scratch_dir
from hubgraph.sources.tables import read_table
from hubgraph.sources.text import (
    dedupe_lines,
    malformed_edge_lines,
    malformed_value_lines,
    parse_edge_lines,
    parse_value_lines,
)

#: The greatest number of hubs that a file name can ask for.
GREATEST_K = 20

#: Saved result files are named after their edge file like this.
HUB_LIST_PREFIX, HUB_LIST_SUFFIX = "outputOD-", "-Final/part-r-00000"
DEGREES_SUFFIX = "-unsorted/part-r-00000"
STATE_PREFIX = "outputBFS-"

#: Saved values outside this range do not fit the 32-bit distances of a search state.
INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1


def _edge_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe_lines(read_table(spark, tables_dir, "edge_lines").select("file_name", "line_no", "line"))


def _value_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe_lines(read_table(spark, tables_dir, "value_lines").select("file_name", "line_no", "line"))


def file_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_name, line_no, src, dst`` for every valid line of every edge file."""
    return parse_edge_lines(_edge_lines(spark, tables_dir), "drop").select("file_name", "line_no", "src", "dst")


def read_edge_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed edges of every edge file, one per valid line, repeats kept (lenient mode)."""
    return file_edges(spark, tables_dir)


def read_vertex_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_name, line_no, vertex, value`` of every valid saved result line."""
    return parse_value_lines(_value_lines(spark, tables_dir), "value", "drop").select(
        "file_name", "line_no", "vertex", "value"
    )


def _quarantine(df: DataFrame, purpose: str) -> DataFrame:
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def validate_edge_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed edge lines with the first reason each fails, saved as a quarantine table."""
    bad = malformed_edge_lines(_edge_lines(spark, tables_dir))
    return _quarantine(bad.select("file_name", "line_no", "line", "reason"), "edge-quarantine")


def validate_value_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid saved result lines with the first reason each fails, saved as a quarantine table."""
    bad = malformed_value_lines(_value_lines(spark, tables_dir))
    return _quarantine(bad.select("file_name", "line_no", "line", "reason"), "value-quarantine")


def append_new_lines(lines: DataFrame, table_path: str) -> DataFrame:
    """Append to the table at ``table_path`` the lines whose ``(file_name, line_no)`` it lacks.

    Running again with the same input appends nothing. Returns the table.
    """
    spark = lines.sparkSession
    fresh = dedupe_lines(lines)
    try:
        existing = spark.read.parquet(table_path).select("file_name", "line_no")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        existing = None  # a table that does not exist yet holds no lines
    if existing is not None:
        fresh = fresh.join(existing, ["file_name", "line_no"], "left_anti")
        staged = scratch_dir(spark, "new-lines")
        fresh.write.parquet(staged)
        spark.read.parquet(staged).write.mode("append").parquet(table_path)
    else:
        fresh.write.parquet(table_path)
    return spark.read.parquet(table_path)


def dedupe_edge_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each edge-file line once, saved as a table that re-runs never grow."""
    path = scratch_dir(spark, "edge-lines")
    return append_new_lines(_edge_lines(spark, tables_dir), path).select("file_name", "line_no", "line")


def file_out_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-degree of every source in every edge file (the ranking job's unsorted output)."""
    return deg.out_degree(file_edges(spark, tables_dir), keys=["file_name"])


def edge_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per edge file: its k, row and line counts, valid and malformed lines, sources, top degree.

    One scan and one shuffle by line: each file line is counted with its
    copies, parsed once, and both per-file summaries come from that.
    """
    raw = read_table(spark, tables_dir, "edge_lines").select("file_name", "line_no", "line")
    per_line = raw.groupBy("file_name", "line_no").agg(
        F.count(F.lit(1)).alias("copies"), F.first("line").alias("line")
    )
    src, dst = edge_src_dst(F.col("line"))
    parsed = per_line.select(
        "file_name", "copies", src.alias("src"), (src.isNotNull() & dst.isNotNull()).alias("_ok")
    )
    counts = parsed.groupBy("file_name").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("lines"), F.count_if("_ok").alias("valid")
    )
    per_src = parsed.where("_ok").groupBy("file_name", "src").agg(F.count(F.lit(1)).alias("d"))
    sources = per_src.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("sources"), F.max("d").alias("max_out_degree")
    )
    return counts.join(sources, "file_name", "left").select(
        "file_name",
        k_from_file_name(F.col("file_name")).alias("k"),
        F.col("rows").cast("bigint"),
        F.col("lines").cast("bigint"),
        (F.col("rows") - F.col("lines")).cast("bigint").alias("repeated"),
        F.col("valid").cast("bigint"),
        (F.col("lines") - F.col("valid")).cast("bigint").alias("malformed"),
        F.coalesce(F.col("sources"), F.lit(0)).cast("bigint").alias("sources"),
        F.coalesce(F.col("max_out_degree"), F.lit(0)).cast("bigint").alias("max_out_degree"),
    )


# -- the ranking program --------------------------------------------------------


def ranked_files(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(degrees, top_k, rejected)`` for every edge file whose name gives a k."""
    named = _edge_lines(spark, tables_dir).withColumn("k", k_from_file_name(F.col("file_name")))
    rejected = named.where(F.col("k").isNull()).select("file_name").distinct()
    edges = parse_edge_lines(named.where(F.col("k").isNotNull()), "drop")
    degrees = deg.out_degree(edges, keys=["file_name", "k"])
    top = deg.ranked_top_k(degrees, GREATEST_K, keys=["file_name"]).where("rank <= k")
    return degrees.drop("k"), top.select("file_name", "rank", "vertex", "out_degree"), rejected


def save_ranking(
    degrees: DataFrame, top: DataFrame, rejected: DataFrame, malformed: DataFrame, out_dir: str
) -> None:
    """Write the ranking program's outputs under ``out_dir``, which must not exist yet.

    ``degrees/file_name=<F>/`` holds that file's ``vertex<TAB>count`` lines in
    parallel parts, ``hubs/file_name=<F>/`` one ordered file of its top k,
    ``rejected`` the files whose names give no k and ``malformed`` the
    quarantined lines with their positions.
    """
    line = F.concat_ws("\t", F.col("vertex").cast("string"), F.col("out_degree").cast("string"))
    degrees.select("file_name", line.alias("value")).write.mode("errorifexists").partitionBy(
        "file_name"
    ).text(f"{out_dir}/degrees")
    # A top-k list holds at most k rows per file, so one task per file suffices.
    (
        top.repartition("file_name")
        .sortWithinPartitions("file_name", "rank")
        .select("file_name", line.alias("value"))
        .write.mode("errorifexists")
        .partitionBy("file_name")
        .text(f"{out_dir}/hubs")
    )
    rejected.write.mode("errorifexists").parquet(f"{out_dir}/rejected")
    malformed.write.mode("errorifexists").parquet(f"{out_dir}/malformed")


def rank_hubs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per edge file with a k, the k sources of greatest out-degree, ranked; outputs saved."""
    degrees, top, rejected = ranked_files(spark, tables_dir)
    out_dir = scratch_dir(spark, "ranking")
    malformed = malformed_edge_lines(_edge_lines(spark, tables_dir))
    save_ranking(degrees, top, rejected, malformed, out_dir)
    return top


# -- saved results ----------------------------------------------------------------


def saved_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_value_lines(_value_lines(spark, tables_dir), "value", "drop")


def min_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved search states collapsed to one capped distance per vertex and file."""
    states = saved_values(spark, tables_dir).where(
        F.col("file_name").startswith(STATE_PREFIX) & F.col("value").between(INT32_MIN, INT32_MAX)
    )
    return trav.min_distance(states.withColumnRenamed("value", "distance"), keys=["file_name"])


def top_k_vertices(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k greatest saved degree lines across all saved degree files, ranked."""
    lines = saved_values(spark, tables_dir).where(F.col("file_name").endswith(DEGREES_SUFFIX))
    top = deg.top_k_vertices(lines, k, by="value", tie_breakers=("vertex", "file_name", "line_no"))
    return deg.ranked_top_k(top, k, keys=[], by="value", tie_breakers=("vertex", "file_name", "line_no")).select(
        "rank", "file_name", "vertex", F.col("value").alias("out_degree")
    )


def _is_hub_list(name: Column) -> Column:
    return name.startswith(HUB_LIST_PREFIX) & name.endswith(HUB_LIST_SUFFIX)


def _edge_file_of(name: Column) -> Column:
    """The edge file that a saved hub list is named after."""
    around = len(HUB_LIST_PREFIX) + len(HUB_LIST_SUFFIX)
    return F.substring(name, F.lit(len(HUB_LIST_PREFIX) + 1), F.length(name) - around)


def saved_hub_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_name`` (the edge file), ``saved_rank``, ``vertex``, ``saved_value`` of each saved hub list.

    Ranks follow line order among valid lines; a repeated vertex keeps its first.
    """
    lines = saved_values(spark, tables_dir).where(_is_hub_list(F.col("file_name")))
    named = lines.withColumn("edge_file", _edge_file_of(F.col("file_name")))
    ranked = named.withColumn(
        "saved_rank", F.row_number().over(Window.partitionBy("edge_file").orderBy("line_no"))
    )
    return ranked.groupBy(F.col("edge_file").alias("file_name"), "vertex").agg(
        F.min("saved_rank").cast("int").alias("saved_rank"),
        F.min_by("value", "saved_rank").alias("saved_value"),
    )


def saved_hubs_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each saved hub list against the top k recomputed from its edge file.

    A list or an edge file without any valid line still counts: all vertices of the
    other one are then missing or extra.
    """
    _, top, _ = ranked_files(spark, tables_dir)
    edge_names = read_table(spark, tables_dir, "edge_lines").select("file_name").distinct()
    list_names = read_table(spark, tables_dir, "value_lines").select("file_name").distinct()
    listed = list_names.where(_is_hub_list(F.col("file_name"))).select(_edge_file_of(F.col("file_name")).alias("file_name"))
    files = edge_names.where(k_from_file_name(F.col("file_name")).isNotNull()).join(listed, "file_name")
    audited = saved_hub_lists(spark, tables_dir).join(files, "file_name", "left_semi")
    fresh = top.join(files, "file_name", "left_semi").select(
        "file_name", "vertex", F.col("rank").alias("new_rank"), F.col("out_degree").alias("new_out_degree")
    )
    both = audited.join(fresh, ["file_name", "vertex"], "full")
    status = (
        F.when(F.col("saved_rank").isNull(), F.lit("missing"))
        .when(F.col("new_rank").isNull(), F.lit("extra"))
        .when(
            (F.col("saved_rank") == F.col("new_rank")) & (F.col("saved_value") == F.col("new_out_degree")),
            F.lit("match"),
        )
        .otherwise(F.lit("changed"))
    )
    return both.select(
        "file_name",
        "vertex",
        F.col("saved_rank").cast("int"),
        F.col("saved_value").cast("bigint"),
        F.col("new_rank").cast("int"),
        F.col("new_out_degree").cast("bigint"),
        status.alias("status"),
    )


# -- the search program -------------------------------------------------------------


def search_files(spark: SparkSession, tables_dir: str, run_dir: str) -> tuple[DataFrame, DataFrame]:
    """Search every edge file that has a saved hub list from those hubs, one saved round at a time.

    A round's vertices go to ``found/through=<r>`` and its report to ``progress/round=<r>``
    before the next round starts. A file is done when its count of unreached sources is zero
    or as in the round before. A run that was stopped keeps its rounds and reports, and goes on from
    there when it is started again with the same folder. Files that take part by
    name but have no saved list are named in ``missing_hub_lists``.

    Returns the uncapped distances and the reports of all rounds.
    """
    run = RunFolder(spark, run_dir)
    names = read_table(spark, tables_dir, "edge_lines").select("file_name").distinct()
    named = names.where(k_from_file_name(F.col("file_name")).isNotNull())
    saved = read_table(spark, tables_dir, "value_lines").select("file_name").distinct()
    lists = saved.where(_is_hub_list(F.col("file_name"))).select(_edge_file_of(F.col("file_name")).alias("file_name"))
    run.write(named.join(lists, "file_name", "left_anti"), "missing_hub_lists")
    files = run.write(named.join(lists, "file_name", "left_semi"), "files")
    seeds = saved_hub_lists(spark, tables_dir).join(files, "file_name", "left_semi").select("file_name", "vertex")
    edges = run.read("typed_edges")
    if edges is None:
        edges = run.write(file_edges(spark, tables_dir).join(files, "file_name", "left_semi").select("file_name", "src", "dst"), "typed_edges")
    # The sources that the search may still find, so that late rounds don't read those of the whole graph.
    sources = run.write(edges.select("file_name", F.col("src").alias("vertex")).distinct(), "sources/through=0")

    def per_file(vertices: DataFrame, name: str) -> DataFrame:
        return vertices.groupBy("file_name").agg(F.count("*").alias(name))

    none = F.lit(0).cast("bigint")
    total = files.join(per_file(sources, "unreached_sources"), "file_name", "left")
    at_start = total.select("file_name", F.coalesce("unreached_sources", none).alias("unreached_sources"), none.alias("reached_vertices"), none.alias("before"))

    def report(round_no: int, found: DataFrame) -> bool:
        """Count what the round's start left unreached and what its end has reached; is any file not done?"""
        nonlocal sources
        report = run.read(f"progress/round={round_no}")
        if report is None:
            earlier = run.read(f"found/through={round_no - 1}").where("part = 0")
            last = at_start if round_no == 1 else run.read(f"progress/round={round_no - 1}").where(~_done())
            now = found.where("part = 0")
            reached = per_file(now.unionByName(earlier) if round_no == 1 else now, "_reached")
            hit = per_file(earlier.join(sources, ["file_name", "vertex"]), "_hit")
            counted = last.join(hit, "file_name", "left").join(reached, "file_name", "left").select(
                "file_name",
                F.lit(round_no).alias("round_no"),
                (F.col("unreached_sources") - F.coalesce("_hit", none)).alias("unreached_sources"),
                (F.col("reached_vertices") + F.coalesce("_reached", none)).alias("reached_vertices"),
                (none if round_no == 1 else F.col("unreached_sources")).alias("before"),
            )
            report = run.write(counted, f"progress/round={round_no}")
        # After rounds 2, 3, 5, 9, 17 and so on, so that this takes few jobs.
        useful = run.read(f"edges/through={round_no - 1}") if round_no > 2 and (round_no - 2).bit_count() == 1 else None
        if useful is not None:
            ends = useful.select("file_name", F.col("dst").alias("vertex"))
            name = f"sources/through={round_no - 1}"
            sources = run.read(name) or run.write(sources.join(ends, ["file_name", "vertex"], "left_semi"), name)
        return not report.where(~_done()).isEmpty()

    found = frontier_search(edges, seeds, keys=["file_name"], run_dir=run_dir, after_round=report)
    rounds = spark.read.parquet(f"{run.path}/progress/*")
    return found, rounds.select("file_name", "round_no", "unreached_sources", "reached_vertices")


def _done() -> Column:
    """Whether the search of a report's file ends with that round."""
    return (F.col("unreached_sources") == 0) | (F.col("unreached_sources") == F.col("before"))


def hub_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per edge file with a saved hub list: distance from the nearest saved hub.

    Saves, besides the rounds (see ``search_files``), ``final/file_name=<F>/`` with the distances
    in ascending order as ``vertex<TAB>distance``.
    """
    run_dir = scratch_dir(spark, "hub-search")
    found, _ = search_files(spark, tables_dir, run_dir)
    capped = found.select("file_name", "vertex", F.least(F.col("distance"), F.lit(DEFAULT_CAP)).cast("int").alias("distance"))
    (
        capped.orderBy("file_name", "distance", "vertex")
        .select("file_name", F.concat_ws("\t", F.col("vertex").cast("string"), F.col("distance").cast("string")).alias("value"))
        .write.partitionBy("file_name")
        .text(f"{run_dir}/final")
    )
    return capped


def hub_search_round_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per edge file and round of its search: sources unreached as it starts, vertices reached as it ends."""
    return search_files(spark, tables_dir, scratch_dir(spark, "hub-search"))[1]


def edge_file_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each edge file's unconnected parts, named after their smallest vertex."""
    return connected_components(file_edges(spark, tables_dir), keys=["file_name"])


# -- reference SQL (DuckDB, over views named after the tables) ----------------

# Each file line once, split at single spaces; valid when tokens 1 and 2 are
# 64-bit integers written as an optional minus and ASCII digits.
_VALID_EDGE_LINES_SQL = (
    "lines AS (SELECT DISTINCT file_name, line_no, line FROM edge_lines), "
    "tokens AS (SELECT file_name, line_no, string_split(line, ' ') AS t FROM lines), "
    "valid AS (SELECT file_name, line_no, TRY_CAST(t[2] AS BIGINT) AS src, "
    "TRY_CAST(t[3] AS BIGINT) AS dst FROM tokens WHERE len(t) >= 3 "
    "AND regexp_full_match(t[2], '-?[0-9]+') AND regexp_full_match(t[3], '-?[0-9]+') "
    "AND TRY_CAST(t[2] AS BIGINT) IS NOT NULL AND TRY_CAST(t[3] AS BIGINT) IS NOT NULL)"
)
_FILE_K_SQL = (
    "CASE WHEN contains(file_name, 'case1') OR contains(file_name, 'edges.txt') THEN 2 "
    "WHEN contains(file_name, 'case2') OR contains(file_name, 'case3') THEN 20 END"
)

READ_EDGE_LIST_SQL = f"WITH {_VALID_EDGE_LINES_SQL} SELECT file_name, line_no, src, dst FROM valid"

FILE_OUT_DEGREE_SQL = (
    f"WITH {_VALID_EDGE_LINES_SQL} SELECT file_name, src AS vertex, COUNT(*) AS out_degree "
    "FROM valid GROUP BY file_name, src"
)

RANK_HUBS_JOB_SQL = (
    f"WITH {_VALID_EDGE_LINES_SQL}, "
    f"k AS (SELECT DISTINCT file_name, {_FILE_K_SQL} AS k FROM edge_lines), "
    "deg AS (SELECT file_name, src AS vertex, COUNT(*) AS out_degree FROM valid GROUP BY file_name, src), "
    "ranked AS (SELECT file_name, vertex, out_degree, ROW_NUMBER() OVER "
    "(PARTITION BY file_name ORDER BY out_degree DESC, vertex) AS rank FROM deg) "
    "SELECT file_name, CAST(rank AS INT) AS rank, vertex, out_degree FROM ranked JOIN k USING (file_name) "
    "WHERE k.k IS NOT NULL AND rank <= k.k"
)

EDGE_FILE_REPORT_SQL = (
    f"WITH {_VALID_EDGE_LINES_SQL}, "
    "f AS (SELECT file_name, COUNT(*) AS rows, COUNT(DISTINCT line_no) AS lines FROM edge_lines "
    "GROUP BY file_name), "
    "v AS (SELECT file_name, COUNT(*) AS valid, COUNT(DISTINCT src) AS sources FROM valid GROUP BY file_name), "
    "m AS (SELECT file_name, MAX(n) AS max_out_degree FROM "
    "(SELECT file_name, src, COUNT(*) AS n FROM valid GROUP BY file_name, src) GROUP BY file_name) "
    f"SELECT file_name, {_FILE_K_SQL} AS k, rows, lines, rows - lines AS repeated, "
    "COALESCE(valid, 0) AS valid, lines - COALESCE(valid, 0) AS malformed, COALESCE(sources, 0) AS sources, "
    "COALESCE(max_out_degree, 0) AS max_out_degree "
    "FROM f LEFT JOIN v USING (file_name) LEFT JOIN m USING (file_name)"
)

# Saved hub lists: valid tab-separated lines of 'outputOD-<file>-Final/part-r-00000'.
_SAVED_HUBS_SQL = (
    "vlines AS (SELECT DISTINCT file_name, line_no, line FROM value_lines), "
    "vtokens AS (SELECT file_name, line_no, string_split(line, chr(9)) AS t FROM vlines), "
    "vvalid AS (SELECT file_name AS saved, line_no, TRY_CAST(t[1] AS BIGINT) AS vertex, "
    "TRY_CAST(t[2] AS BIGINT) AS value FROM vtokens WHERE len(t) >= 2 "
    "AND regexp_full_match(t[1], '-?[0-9]+') AND regexp_full_match(t[2], '-?[0-9]+') "
    "AND TRY_CAST(t[1] AS BIGINT) IS NOT NULL AND TRY_CAST(t[2] AS BIGINT) IS NOT NULL), "
    f"files AS (SELECT DISTINCT file_name FROM edge_lines WHERE ({_FILE_K_SQL}) IS NOT NULL), "
    "hub_lists AS (SELECT f.file_name, s.line_no, s.vertex, s.value FROM files f JOIN vvalid s "
    "ON s.saved = 'outputOD-' || f.file_name || '-Final/part-r-00000')"
)

HUB_SEARCH_JOB_SQL = (
    f"WITH RECURSIVE {_VALID_EDGE_LINES_SQL}, {_SAVED_HUBS_SQL}, "
    "seeds AS (SELECT DISTINCT file_name, vertex FROM hub_lists), "
    "edges AS (SELECT v.file_name, v.src, v.dst FROM valid v WHERE v.file_name IN (SELECT file_name FROM seeds)), "
    "bfs(file_name, vertex, distance) USING KEY (file_name, vertex) AS ("
    " SELECT file_name, vertex, 0 FROM seeds"
    " UNION"
    " SELECT DISTINCT b.file_name, e.dst, b.distance + 1 FROM bfs b"
    " JOIN edges e ON e.file_name = b.file_name AND e.src = b.vertex"
    " WHERE NOT EXISTS (SELECT 1 FROM recurring.bfs r WHERE r.file_name = b.file_name AND r.vertex = e.dst)) "
    "SELECT file_name, vertex, LEAST(distance, 100) AS distance FROM bfs"
)

# The search above, and for every round r the sources and vertices within r - 1 and r hops.
HUB_SEARCH_ROUND_LOG_SQL = (
    f"{HUB_SEARCH_JOB_SQL.rsplit('SELECT', 1)[0]}, "
    "part AS (SELECT file_name FROM files WHERE 'outputOD-' || file_name || '-Final/part-r-00000' IN (SELECT file_name FROM value_lines)), "
    "src AS (SELECT DISTINCT file_name, src AS vertex FROM valid), "
    "log AS (SELECT p.file_name, r, "
    "(SELECT COUNT(*) FROM src s LEFT JOIN bfs b ON b.file_name = s.file_name AND b.vertex = s.vertex "
    "WHERE s.file_name = p.file_name AND (b.distance IS NULL OR b.distance >= r)) AS c, "
    "(SELECT COUNT(*) FROM bfs b WHERE b.file_name = p.file_name AND b.distance <= r) AS n "
    "FROM part p CROSS JOIN generate_series(1, 300) AS g(r)), "
    "marked AS (SELECT *, c = 0 OR c = LAG(c, 1, 0) OVER (PARTITION BY file_name ORDER BY r) AS stop FROM log), "
    "ends AS (SELECT file_name, MIN(r) AS last FROM marked WHERE stop GROUP BY file_name) "
    "SELECT file_name, CAST(r AS INT) AS round_no, c AS unreached_sources, n AS reached_vertices FROM marked JOIN ends USING (file_name) WHERE r <= last"
)

EDGE_FILE_COMPONENTS_SQL = (
    f"WITH RECURSIVE {_VALID_EDGE_LINES_SQL}, "
    "either_way AS (SELECT file_name, src AS a, dst AS b FROM valid UNION SELECT file_name, dst, src FROM valid), "
    "ids AS (SELECT DISTINCT file_name, a AS vertex FROM either_way), "
    "low(file_name, vertex, component) USING KEY (file_name, vertex) AS ("
    " SELECT file_name, vertex, vertex FROM ids"
    " UNION"
    " SELECT l.file_name, e.b, MIN(l.component) FROM low l JOIN either_way e ON e.file_name = l.file_name AND e.a = l.vertex"
    " JOIN recurring.low o ON o.file_name = l.file_name AND o.vertex = e.b GROUP BY l.file_name, e.b, o.component"
    " HAVING MIN(l.component) < o.component) "
    "SELECT file_name, vertex, component FROM low"
)
