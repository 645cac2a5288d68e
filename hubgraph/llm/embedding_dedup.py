"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

A rotation learned on a sample turns vectors into balanced binary codes that keep close
vectors close (iterative quantisation, Gong and Lazebnik, 2011). The codes are cut into
substrings, one table each; vectors that share a substring are candidates and are
compared by cosine in double precision. Every vector is indexed. The number of tables
follows from the substring length so that a pair right at the threshold is found with a
chance of ``RECALL``; closer pairs are found more surely. Codes are taken after the mean
is subtracted, which widens angles where vectors share a common direction, so the widened
angle is what counts.

Equal vectors are compared once. A crowded cell is split into blocks, and blocks are
compared pair by pair, each in a group of bounded size. Groups return counts and
component labels, never their pairs.

Vectors of different lengths never link; each length is indexed on its own. Vectors that
are null, zero, or that hold null or non-finite components link with nothing. Repeated
rows link with each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubgraph.llm.components import connected_components, link_labels
from hubgraph.session import scratch_dir
from hubgraph.sources.tables import read_table

MIN_COSINE, RECALL = 0.95, 0.95
#: Vectors the rotations are learned on, vectors in a block, and table entries in a task's group.
SAMPLE, BLOCK, GROUP = 20_000, 1024, 20_000
#: Above this number of tables, shorter substrings find the same pairs with less data and more comparisons.
MOST_TABLES = 32


def learn_rotation(vectors: np.ndarray, seed: int, rounds: int = 30) -> np.ndarray:
    """A projection onto principal axes, rotated so that the signs lose as little as possible."""
    axes = np.linalg.eigh(np.cov(vectors.T))[1][:, ::-1]
    projected = vectors @ axes
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(axes.shape[1],) * 2))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(projected.T @ np.sign(projected @ rotation))
        rotation = left @ right
    return axes @ rotation


def centred_angle(centred: np.ndarray) -> float:
    """The angle that pairs at ``MIN_COSINE`` have after centring; all but a few vectors near the mean have a smaller one."""
    spread = np.quantile((centred**2).sum(axis=1), 1 - RECALL)
    return math.acos(max(-1.0, 1 - (1 - MIN_COSINE) / max(spread, 1e-12)))


def table_plan(rows: int, dims: int, angle: float) -> tuple[int, int]:
    """Bits per table, growing with the logarithm of the rows, and the number of tables for ``RECALL``.

    With 0 bits all vectors share one cell, and every pair is compared.
    """
    for bits in range(max(1, min(dims, 48, math.ceil(math.log2(max(rows, 256))))), 0, -1):
        same = (1 - angle / math.pi) ** bits
        if 1 - (1 - same) ** MOST_TABLES >= RECALL:
            return bits, math.ceil(math.log(1 - RECALL) / math.log(1 - same))
    return 0, 1


def hash_codes(vectors: np.ndarray, mean: np.ndarray, rotations: list[np.ndarray], bits: int, tables: int) -> np.ndarray:
    """One integer per vector and table."""
    weights = 1 << np.arange(bits, dtype=np.int64)
    signs = [(vectors - mean) @ r > 0 for r in rotations]
    pieces = [s[:, i : i + bits] @ weights for s in signs for i in range(0, s.shape[1] - bits + 1, max(bits, 1))]
    return np.column_stack(pieces[:tables])


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(column: pa.Array | pa.ChunkedArray, rows: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _compare(table: pa.Table) -> pa.Table:
    """Links found in a group of cells: new ones per vector, and the component label in each cell."""
    ids, copies, cell, at, side = (table[c].to_numpy() for c in ("id", "copies", "cell", "at", "side"))
    unit, codes = _unit(_matrix(table["vector"], len(ids))), _matrix(table["codes"], len(ids))
    order = np.lexsort((ids, cell))
    out: dict[str, list[np.ndarray]] = {"id": [], "links": [], "label": []}
    for rows in np.split(order, np.flatnonzero(np.diff(cell[order])) + 1):
        linked = unit[rows] @ unit[rows].T >= MIN_COSINE
        np.fill_diagonal(linked, False)
        if not linked.any():
            continue
        new = linked.copy()
        for earlier in range(at[rows[0]]):
            new &= codes[rows, earlier][:, None] != codes[rows, earlier]
        if side[rows].any():  # two blocks of a cell: pairs inside one are counted elsewhere
            new &= side[rows][:, None] != side[rows]
        out["id"].append(ids[rows])
        out["links"].append(new @ copies[rows])
        out["label"].append(ids[rows][link_labels(linked)])
    return pa.table({k: np.concatenate(v) if v else np.empty(0, np.int64) for k, v in out.items()})


def _code_plan(distinct: DataFrame, rows: int, dims: int) -> tuple[np.ndarray, list[np.ndarray], int, int]:
    """What ``hash_codes`` needs for the vectors of one length, learned on a sample."""
    sample = _unit(np.array([r["vector"] for r in distinct.where(F.size("vector") == dims).orderBy(F.xxhash64("vector")).limit(SAMPLE).select("vector").toLocalIterator()]))
    mean = sample.mean(axis=0)
    bits, tables = table_plan(rows, dims, centred_angle(sample - mean))
    per_rotation = dims // max(bits, 1)
    return mean, [learn_rotation(sample - mean, seed) for seed in range(-(-tables // per_rotation))], bits, tables


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def link_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` for every row of ``embeddings(vec_id, embedding)``."""
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    fine = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists("vector", lambda x: x != 0)
    usable = rows.where(fine)
    if usable.isEmpty():
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    distinct = _stored(
        usable.groupBy("vector").agg(F.min("vec_id").alias("lowest"), F.count("*").alias("copies"))
        .withColumn("id", F.monotonically_increasing_id()),
        "distinct-vectors",
    )
    # The few vectors of a rare length share one cell, and all their pairs are compared.
    lengths = distinct.groupBy(F.size("vector").alias("dims")).count().where(F.col("count") > BLOCK).collect()
    plans = {n["dims"]: _code_plan(distinct, n["count"], n["dims"]) for n in lengths}

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_dims = batch["dims"].to_numpy()
            for dims in np.unique(all_dims):
                part = batch.take(pa.array(np.flatnonzero(all_dims == dims)))
                codes = np.zeros((part.num_rows, 1), np.int64)
                if dims in plans:
                    codes = hash_codes(_unit(_matrix(part["vector"], part.num_rows)), *plans[dims])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(list(codes), pa.list_(pa.int64()))], [*part.schema.names, "codes"])

    sized = distinct.select("id", "copies", "vector", F.size("vector").alias("dims"))
    codes = _stored(sized.mapInArrow(coded, "id long, copies long, vector array<double>, dims int, codes array<long>"), "vector-codes")
    entries = codes.select("*", F.posexplode("codes").alias("at", "code"))
    cells = _stored(entries.groupBy("dims", "at", "code").agg(F.count("*").alias("members")).where("members > 1"), "code-cells")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    paired = (
        entries.join(cells, ["dims", "at", "code"]).withColumn("blocks", blocks).withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("cell", F.xxhash64("dims", "at", "code", F.least("own", "other"), F.greatest("own", "other")))
        # 1 and 2 tell the two blocks apart; a block compared with itself has 0.
        .withColumn("side", F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2))
    )
    total = cells.agg(F.sum(F.col("members") * blocks)).first()[0] or 0
    groups = max(2 * embeddings.sparkSession.sparkContext.defaultParallelism, total // GROUP + 1)
    found = _stored(
        paired.select("id", "copies", "vector", "dims", "codes", "at", "cell", "side", F.pmod("cell", F.lit(groups)).alias("group"))
        .groupBy("dims", "group").applyInArrow(_compare, "id long, links long, label long"),
        "vector-links",
    )
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    names = connected_components(found.select(F.col("id").alias("a"), F.col("label").alias("b")))
    named = distinct.join(counts, "id", "left").join(names, "id", "left").select(
        "vector", "lowest", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("part")
    )
    lowest = named.groupBy("part").agg(F.min("lowest").alias("component_id"))
    return rows.join(named.join(lowest, "part").drop("lowest", "part"), "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id")
    )


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which embeddings nearly repeat others, and the one of each component that stays."""
    links = link_vectors(read_table(spark, tables_dir, "embeddings"))
    return links.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
