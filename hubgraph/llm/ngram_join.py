"""Exact near-duplicate join: documents whose sets of word n-grams have a Jaccard similarity of at least t.

The documents-by-n-grams incidence matrix is multiplied by its transpose in blocks of
n-grams. Only a prefix of each document's n-grams, in one global order, enters the
product: two documents similar enough must share part of it, and how much, and how early
in both, follows from their sizes. Pairs whose accumulated overlap stays below that bound
are discarded; the rest are compared on their full sets, so no link is lost and none is false.

Two things keep hot groups from blowing up the product. N-grams that many documents
share come last in the global order, so they rarely enter a prefix. And documents that
resemble one leader by their min-hashes are first gathered in clusters. The product then
counts overlaps between clusters: for two of them it gives one row with the largest overlap
of their documents. Full sets are compared within each cluster and with the documents of
clusters that overlap it enough, in blocks of bounded size that return component labels,
not pairs.

N-grams and sets are identified by 64-bit hashes. A text shorter than n words counts as
one n-gram; null, empty and blank texts have none and link with nothing. Repeated rows
and null ids are fine: links are between texts, and each row gets its text's component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hubgraph.llm.components import connected_components, link_labels
from hubgraph.session import scratch_dir
from hubgraph.sources.tables import read_table

WORDS, PERCENT = 5, 75
SKETCH, ALIKE = 16, 4
#: N-grams in this many documents come last in the global order; at most so many of them are listed.
COMMON_DOCS, MAX_COMMON = 40, 250_000
#: Documents of a cluster compared at once; an n-gram in up to FEW of them is counted pair by pair.
CLUSTER_BLOCK, FEW = 512, 6
#: So many shared n-grams make a candidate pair. More let fewer pairs pass, but count further into the prefixes.
COUNTED = 4
#: Up to so many documents, the whole incidence matrix is small enough to multiply at once.
SMALL_CELL = 16
#: Rows of two integers that may be broadcast, about 100 MB.
BROADCAST_ROWS = 2_000_000
#: Matrix entries in a block, and pairs held at once.
BLOCK_ENTRIES, PAIR_CHUNK = 1_000_000, 1_000_000

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def ngram_hashes(text: str | None, words: int = WORDS) -> np.ndarray:
    """The sorted distinct hashes of a text's word n-grams, A-Z lower-cased."""
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    width = min(words, len(found))
    mixed = np.full(len(found) - width + 1, width, np.uint64)
    for i in range(width):
        mixed = _mix(mixed * _ODD + hashes[i : len(found) - width + 1 + i])
    return np.unique(mixed)


def prefix_length(size: Column | np.ndarray | int, percent: int = PERCENT):
    """How many of a set's first elements any similar enough set shares one of."""
    return size - (percent * size + 99) // 100 + 1 if not isinstance(size, Column) else size - F.ceil(size * percent / 100) + 1


def common_size(size: np.ndarray, other: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """How many elements two sets of these sizes share at least, if they are similar enough."""
    return -(-(size + other) * percent // (100 + percent))


def needed_overlap(size: np.ndarray, other: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """How many shared elements of the prefixes of two similar enough sets are counted: ``COUNTED``, or all if fewer are sure."""
    outside = np.maximum(size - prefix_length(size, percent), other - prefix_length(other, percent))
    return np.minimum(common_size(size, other, percent) - outside, COUNTED)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _lists(parts: list[np.ndarray], kind=np.uint64) -> pa.Array:
    ends = np.cumsum([0, *map(len, parts)], dtype=np.int32)
    flat = np.concatenate(parts) if parts else np.empty(0, kind)
    return pa.ListArray.from_arrays(pa.array(ends), _signed(flat))


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text its set's size, id and min-hashes; then the task's repeated prefix n-grams and their counts."""
    seeds = _mix(np.arange(1, SKETCH + 1, dtype=np.uint64) * _ODD) | np.uint64(1)
    prefixes: list[np.ndarray] = []
    held = 0

    def common() -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate(prefixes or [np.empty(0, np.uint64)]), return_counts=True)
        often = counts > 2
        return pa.RecordBatch.from_pydict({
            "doc_id": pa.nulls(1, pa.int64()), "text_key": pa.nulls(1, pa.int64()), "size": pa.nulls(1, pa.int64()), "set_id": pa.nulls(1, pa.int64()),
            "sketch": _lists([values[often]]), "counts": _lists([counts[often].astype(np.uint64)]),
        })

    for batch in batches:
        sizes, ids, sketches = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.uint64), []
        for i, text in enumerate(batch["text"]):
            grams = ngram_hashes(text.as_py())
            sizes[i], ids[i] = len(grams), xxhash.xxh3_64_intdigest(grams.tobytes())
            sketches.append(_mix(grams[:, None] * seeds).min(axis=0) if len(grams) else grams)
            if len(grams):
                prefixes.append(grams[: prefix_length(len(grams))].copy())  # a mere slice would keep the whole set in memory
                held += len(prefixes[-1])
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch["doc_id"], "text_key": batch["text_key"], "size": pa.array(sizes), "set_id": _signed(ids),
            "sketch": _lists(sketches), "counts": pa.nulls(len(batch), pa.list_(pa.int64())),
        })
        if held > 5 * BLOCK_ENTRIES:
            yield common()
            prefixes, held = [], 0
    yield common()


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _sized(stored: DataFrame) -> DataFrame:
    """A stored list of keys, marked for broadcast if it is short enough; longer ones are shuffled."""
    return F.broadcast(stored) if stored.count() <= BROADCAST_ROWS else stored


def _full_sets(texts: DataFrame, profiles: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(set_id, grams)`` for the set ids in ``wanted``."""
    chosen = _stored(profiles.join(wanted, "set_id").select("set_id", "text_key"), "wanted-sets")

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"set_id": batch["set_id"], "grams": _lists([ngram_hashes(t) for t in batch["text"].to_pylist()])})

    found = texts.select("text_key", "text").join(_sized(chosen), "text_key").select("set_id", "text").mapInArrow(full, "set_id long, grams array<long>")
    return found.dropDuplicates(["set_id"])


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """The sizes of all pairwise intersections, as the product of the incidence matrix with its transpose."""
    n = len(sets)
    gram, owner = np.concatenate(sets), np.repeat(np.arange(n), [len(s) for s in sets])
    if n <= SMALL_CELL:
        values, column = np.unique(gram, return_inverse=True)
        matrix = np.zeros((n, len(values)), np.float32)
        matrix[owner, column] = 1
        return matrix @ matrix.T
    order = np.argsort(gram, kind="stable")
    gram, owner = gram[order], owner[order]
    starts = np.flatnonzero(np.r_[True, gram[1:] != gram[:-1]])
    holders = np.diff(np.r_[starts, len(gram)])
    product = np.zeros((n, n), np.float32)
    for m in range(2, FEW + 1):
        rows = owner[starts[holders == m][:, None] + np.arange(m)]
        for i in range(m):
            for j in range(m):
                if i != j:
                    product += np.bincount(rows[:, i] * n + rows[:, j], minlength=n * n).reshape(n, n)
    many = np.flatnonzero(holders > FEW)
    for at in range(0, len(many), 2048):
        chunk = many[at : at + 2048]
        matrix = np.zeros((n, len(chunk)), np.float32)
        for column, k in enumerate(chunk):
            matrix[owner[starts[k] : starts[k] + holders[k]], column] = 1
        product += matrix @ matrix.T
    return product


def _compare_cells(table: pa.Table) -> pa.Table:
    """In each cell of a group, the first document that every linked one is connected with."""
    ids, cells = table["set_id"].to_numpy(), table["cell"].to_numpy()
    grams = table["grams"].combine_chunks()
    values, ends = grams.values.to_numpy(), grams.offsets.to_numpy()
    order = np.lexsort((ids, cells))
    out = [[np.empty(0, np.int64)], [np.empty(0, np.int64)]]
    for rows in np.split(order, np.flatnonzero(np.diff(cells[order])) + 1):
        shared = overlaps([values[ends[r] : ends[r + 1]] for r in rows])
        sizes = (ends[rows + 1] - ends[rows]).astype(np.int64)
        linked = shared * 100 >= PERCENT * (sizes[:, None] + sizes - shared)
        np.fill_diagonal(linked, False)
        labels = link_labels(linked)
        joined = labels != np.arange(len(rows))
        out[0].append(ids[rows][joined])
        out[1].append(ids[rows][labels[joined]])
    return pa.table({"a": np.concatenate(out[0]), "b": np.concatenate(out[1])})


def _gatherings(sets: DataFrame, clusters: DataFrame, pairs: DataFrame) -> DataFrame:
    """``(set_id, host, guest)``: each cluster's sets, and as guests those of smaller clusters it is paired with.

    A set outside all clusters is a cluster of its own.
    """
    members = sets.join(clusters, sets["set_id"] == clusters["id"], "left").select("set_id", F.coalesce("component", "set_id").alias("part"))
    members = _stored(members, "cluster-members")
    sizes = members.groupBy("part").agg(F.count("*").alias("n"))
    for side in ("a", "b"):
        pairs = pairs.join(sizes.select(F.col("part").alias(side), F.struct("n", "part").alias(f"size_{side}")), side)
    larger, smaller = F.greatest("size_a", "size_b"), F.least("size_a", "size_b")
    visits = _stored(pairs.select(larger["part"].alias("host"), smaller["part"].alias("part")), "cluster-visits")
    hosts = visits.select("host").union(sizes.where("n > 1").select("part")).distinct()
    own = members.join(hosts, members["part"] == hosts["host"]).select("set_id", "host", F.lit(False).alias("guest"))
    return own.unionByName(members.join(visits, "part").select("set_id", "host", F.lit(True).alias("guest")))


def _gathered_links(texts: DataFrame, sets: DataFrame, gathered: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect all similar documents of each gathering, by their full sets."""
    gathered = _stored(gathered, "gatherings")
    full = _full_sets(texts, sets, gathered.select("set_id").distinct())
    count = lambda rows: F.ceil(F.count_if(rows) / CLUSTER_BLOCK).cast("int")
    sizes = gathered.groupBy("host").agg(count(~F.col("guest")).alias("own_blocks"), count(F.col("guest")).alias("guest_blocks"))
    blocks, spread = F.col("own_blocks") + F.col("guest_blocks"), F.xxhash64("set_id")
    block = F.when(F.col("guest"), F.col("own_blocks") + F.pmod(spread, "guest_blocks")).otherwise(F.pmod(spread, "own_blocks"))
    # Every block of the host's own sets meets every other block in a cell of its own.
    paired = (
        gathered.join(sizes, "host").withColumn("block", block.cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.when(F.col("guest"), F.col("own_blocks")).otherwise(blocks) - 1)))
        .where((F.col("block") != F.col("other")) | (blocks == 1))
        .select("set_id", F.xxhash64("host", F.least("block", "other"), F.greatest("block", "other")).alias("cell"))
    )
    paired = _stored(paired, "cells")
    groups = max(4 * texts.sparkSession.sparkContext.defaultParallelism, paired.count() // (4 * CLUSTER_BLOCK) + 1)
    return (
        paired.join(full, "set_id").withColumn("group", F.pmod("cell", F.lit(groups)))
        .groupBy("group").applyInArrow(_compare_cells, "a long, b long").distinct()
    )


def _leader_pairs(sets: DataFrame) -> DataFrame:
    """Each set with the most central sets that share enough of its min-hashes.

    Copies of one text often differ more from each other than from that text, whose
    min-hashes most of them share. So the set with the most common min-hashes leads.
    """
    keys = sets.select("set_id", F.explode("sketch").alias("key"))  # each position has hashes of its own
    shared = _stored(keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "shared-hashes")
    common = _stored(keys.join(_sized(shared), "key"), "common-hashes")
    central = common.groupBy("set_id").agg(F.sum("n").alias("weight"))
    weighed = _stored(common.select("set_id", "key").join(central, "set_id"), "central-sets")
    leaders = _stored(weighed.groupBy("key").agg(F.max(F.struct("weight", "set_id")).alias("leader")).select("key", F.col("leader.set_id").alias("b")), "leaders")
    return (
        weighed.select("key", F.col("set_id").alias("a")).join(_sized(leaders), "key").where("a <> b")
        .groupBy("a", "b").agg(F.count("*").alias("agree")).where(F.col("agree") >= ALIKE).select("a", "b")
    )


def _incidence(common: np.ndarray, blocks: int):
    """Maps texts to the matrix entries of their prefixes, packed by block."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, prefixes = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.uint64), []
            for i, text in enumerate(batch["text"]):
                grams = ngram_hashes(text.as_py())
                sizes[i], ids[i] = len(grams), xxhash.xxh3_64_intdigest(grams.tobytes())
                late = common[np.searchsorted(common[:-1], grams)] == grams if len(common) else np.zeros(len(grams), bool)
                prefixes.append(np.concatenate([grams[~late], grams[late]])[: prefix_length(len(grams))].copy() if len(grams) else grams)
            ids = ids.view(np.int64)
            component = batch["component"]
            known = component.is_valid().to_numpy(zero_copy_only=False)
            info = {"set_id": ids, "part": np.where(known, component.fill_null(0).to_numpy(), ids), "size": sizes}
            yield from _packed(prefixes, info, blocks)

    return entries


def _packed(prefixes: list[np.ndarray], info: dict[str, np.ndarray], blocks: int) -> Iterator[pa.RecordBatch]:
    """One row per block: its n-grams by document, how many each document has, and the documents' ``info``."""
    if not any(map(len, prefixes)):
        return
    grams = np.concatenate(prefixes)
    block = (grams % np.uint64(blocks)).astype(np.int64)
    order = np.argsort(block, kind="stable")
    owner = np.repeat(np.arange(len(prefixes)), [len(p) for p in prefixes])[order]
    bounds = np.searchsorted(block[order], np.arange(blocks + 1))
    place = np.concatenate([np.arange(len(p)) for p in prefixes])[order]
    columns: dict[str, list] = {k: [] for k in ("block", "grams", "place", "runs", *info)}
    for b in np.flatnonzero(np.diff(bounds)):
        span = slice(bounds[b], bounds[b + 1])
        owners, runs = np.unique(owner[span], return_counts=True)
        for k, values in {"block": b, "grams": grams[order[span]], "place": place[span], "runs": runs, **{k: v[owners] for k, v in info.items()}}.items():
            columns[k].append(values)
    yield pa.RecordBatch.from_pydict({k: pa.array(v, pa.int32()) if k == "block" else _lists(v) for k, v in columns.items()})


def _block_product(table: pa.Table) -> pa.Table:
    """For parts whose documents share n-grams of the block: the largest overlap, and the smallest that any pair needs."""
    flat = {k: table[k].combine_chunks().flatten().to_numpy() for k in ("grams", "place", "runs", "set_id", "part", "size")}
    ids, first, local = np.unique(flat["set_id"], return_index=True, return_inverse=True)
    part, size = flat["part"][first], flat["size"][first]
    doc = np.repeat(local, flat["runs"])
    order = np.lexsort((doc, part[doc], flat["grams"]))
    gram, place, doc = flat["grams"][order], flat["place"][order], doc[order]
    fresh = np.ones(len(gram), bool)
    fresh[1:] = (gram[1:] != gram[:-1]) | (doc[1:] != doc[:-1])  # copies of a text count once
    gram, place, doc = gram[fresh], place[fresh], doc[fresh]
    new_gram = np.flatnonzero(np.r_[True, gram[1:] != gram[:-1], True])
    new_part = np.flatnonzero(np.r_[True, (gram[1:] != gram[:-1]) | (part[doc][1:] != part[doc][:-1]), True])
    here = np.arange(len(gram))
    gram_end = new_gram[np.searchsorted(new_gram, here, "right")]
    part_end = new_part[np.searchsorted(new_part, here, "right")]
    partners = gram_end - part_end
    busy = np.flatnonzero(partners)
    keys, counts, at = np.empty(0, np.int64), np.empty(0, np.int64), 0
    reach = np.cumsum(partners[busy])
    while at < len(busy):
        done = reach[at - 1] if at else 0
        upto = max(at + 1, int(np.searchsorted(reach, done + PAIR_CHUNK, "right")))
        rows, n = busy[at:upto], partners[busy[at:upto]]
        one = np.repeat(rows, n)
        other = np.repeat(part_end[rows] - np.r_[0, np.cumsum(n)[:-1]], n) + np.arange(n.sum())
        left, right = doc[one], doc[other]
        # Similar sets share the first few of their common n-grams early enough in both for the others to follow.
        rest = common_size(size[left], size[right]) - needed_overlap(size[left], size[right])
        fits = (place[one] < size[left] - rest) & (place[other] < size[right] - rest)
        pair = np.minimum(left, right)[fits] * len(ids) + np.maximum(left, right)[fits]
        keys, where = np.unique(np.r_[keys, pair], return_inverse=True)
        counts = np.bincount(where, np.r_[counts, np.ones(len(pair), np.int64)], len(keys)).astype(np.int64)
        at = upto
    left, right = keys // max(len(ids), 1), keys % max(len(ids), 1)
    needed = needed_overlap(size[left], size[right])
    low, high = np.minimum(part[left], part[right]), np.maximum(part[left], part[right])
    order = np.lexsort((high, low))
    low, high = low[order], high[order]
    starts = np.flatnonzero(np.r_[True, (low[1:] != low[:-1]) | (high[1:] != high[:-1])][: len(low)])
    most, least = (f.reduceat(v[order], starts) if len(starts) else v for f, v in ((np.maximum, counts), (np.minimum, needed)))
    return pa.table({"a": low[starts], "b": high[starts], "shared": most, "needed": least})


def _product_pairs(texts: DataFrame, sets: DataFrame, clusters: DataFrame, common: np.ndarray) -> DataFrame:
    """Pairs of clusters whose documents' prefix overlap may reach the bound their sizes set.

    The largest overlaps of all blocks add up to at least the overlap of any two documents.
    """
    spark = texts.sparkSession
    entries = sets.agg(F.sum(prefix_length(F.col("size")))).first()[0] or 0
    blocks = max(spark.sparkContext.defaultParallelism, int(entries) // BLOCK_ENTRIES + 1)
    parts = _stored(sets.join(clusters, sets["set_id"] == clusters["id"]).select("text_key", "component"), "clustered-texts")
    matrix = texts.where("text is not null").join(_sized(parts), "text_key", "left").select("text", "component")
    lists = ", ".join(f"{k} array<long>" for k in ("grams", "place", "runs", "set_id", "part", "size"))
    product = (
        matrix.mapInArrow(_incidence(common, blocks), f"block int, {lists}").repartition(blocks, "block")
        .groupBy("block").applyInArrow(_block_product, "a long, b long, shared long, needed long")
        .groupBy("a", "b").agg(F.sum("shared").alias("shared"), F.min("needed").alias("needed"))
    )
    return product.where("shared >= needed").select("a", "b")


def _text_components(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_key, n_shingles, part)`` for every row; texts connected by links share a part.

    ``part`` is null where a text has no n-grams.
    """
    texts = _texts(docs)
    rows = _stored(
        texts.mapInArrow(_profiles, "doc_id long, text_key long, size long, set_id long, sketch array<long>, counts array<long>"), "text-profiles"
    )
    profiles = rows.where("size is not null")
    listed = (
        rows.where("size is null").select(F.explode(F.arrays_zip("sketch", "counts")).alias("c")).groupBy("c.sketch")
        .agg(F.sum("c.counts").alias("n")).where(F.col("n") >= COMMON_DOCS).orderBy(F.desc("n"), "sketch").limit(MAX_COMMON).toPandas()
    )
    common = np.sort(listed["sketch"].to_numpy(np.int64).view(np.uint64))
    sets = profiles.where("size > 0").groupBy("set_id").agg(F.min("text_key").alias("text_key"), F.first("size").alias("size"), F.first("sketch").alias("sketch"))
    sets = _stored(sets, "distinct-sets")
    clusters = _stored(connected_components(_leader_pairs(sets)), "clusters")
    overlapping = _stored(_product_pairs(texts, sets, clusters, common), "product-pairs")
    names = connected_components(_gathered_links(texts, sets, _gatherings(sets, clusters, overlapping)))
    return profiles.join(names, profiles["set_id"] == names["id"], "left").select(
        "doc_id", "text_key", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.coalesce("component", "set_id")).alias("part")
    )


def near_duplicate_components(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest id reachable over links between similar texts.
    """
    named = _text_components(docs)
    lowest = named.where("part is not null").groupBy("part").agg(F.min("doc_id").alias("lowest"))
    component = F.when(F.col("part").isNull(), F.col("doc_id")).otherwise(F.col("lowest"))
    return named.join(lowest, "part", "left").select("doc_id", "n_shingles", component.alias("component_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group of similar texts, the one with the smallest id, with all its columns.

    Rows without any word are kept.
    """
    named = _text_components(docs).where("part is not null")
    first = named.groupBy("part").agg(F.min(F.struct("doc_id", "text_key")).alias("first")).select("first.*")
    kept = first.select(F.col("doc_id").alias("_kept_id"), F.col("text_key").alias("_kept_key"))
    wordless = (~F.coalesce(F.col("text"), F.lit("")).rlike(r"[^\x20\x09-\x0D]")).alias("wordless")
    keyed = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", F.xxhash64("text").alias("key"), wordless)
    same = F.col("doc_id").eqNullSafe(F.col("_kept_id")) & (F.col("key") == F.col("_kept_key"))
    chosen = keyed.where("not wordless").join(kept, same, "left_semi").dropDuplicates(["doc_id", "key"])
    return chosen.unionByName(keyed.where("wordless")).select("row.*")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: five-word n-grams, Jaccard similarity 0.75 or more."""
    return near_duplicate_components(read_table(spark, tables_dir, "documents"))
