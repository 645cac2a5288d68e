"""A Merkle manifest of a document table: one hash that any changed document changes.

Every document is a leaf, the SHA-256 of its fields. The leaves of each language, in the order of their ids,
are hashed eight at a time until one hash is left; the languages' hashes are combined
likewise into the root. All hashes are lowercase hexadecimal text.

A parent keeps a copy of its hash state from before each child's place. To put another
child there, hashing goes on from that copy with the new child and those to its right; what
stands to its left is never hashed again. So a document's root is found from its leaf alone,
without building the tree anew.

The tree is built in blocks of ``BLOCK`` neighbouring nodes, each the work of one task at a time,
whatever the size of a language. Going up, a block gives its top hash. Going down, a block gets
the siblings of its path to the root in one row and passes them on.

Null fields count as such, null languages form one tree, rows with equal or null ids are ordered by their hash, and an
empty table gives no rows. Only the five fields are read; other columns change nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubgraph.operators.numbering import number_sorted_rows
from hubgraph.session import RunFolder, scratch_dir

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
ARITY = 8
LEVELS = 4
#: Nodes that one block holds: what ``LEVELS`` rounds of hashing turn into one.
BLOCK = ARITY**LEVELS

_NODE = "tree long, size long, pos long, hash string"
_PATH = "tree long, pos long, subroot string, left array<string>, right array<string>"
_PROOF = "doc_id {}, leaf string, subroot string, proof_sha256 string, folded_root string"


def leaf_hash(**changed: Column) -> Column:
    """The hash of a document's fields, each ``-`` if null, else its bytes with their number before them."""
    values = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def _height(size: int) -> int:
    """Rounds of hashing within one block of a tree with ``size`` nodes at its foot."""
    levels = 0
    while levels < LEVELS and size > 1:
        size, levels = -(-size // ARITY), levels + 1
    return levels


def _above(size: int) -> int:
    """How many blocks stand over the ``size`` nodes at the foot of a tree."""
    return -(-size // ARITY ** _height(size))


class Block:
    """The tree over neighbouring nodes, with the hash states kept before each child's place."""

    def __init__(self, hashes: list[str], levels: int) -> None:
        self.levels: list[list[str]] = []
        self._states: list[list] = []
        for _ in range(levels):
            states, parents = [], []
            for first in range(0, len(hashes), ARITY):
                state = hashlib.sha256()
                for child in hashes[first : first + ARITY]:
                    states.append(state.copy())
                    state.update(child.encode())
                parents.append(state.hexdigest())
            self.levels.append(hashes)
            self._states.append(states)
            hashes = parents
        self.top = hashes[0]

    def siblings(self, at: int) -> tuple[list[str], list[str]]:
        """What stands left and right of a node and of its ancestors, level by level."""
        left, right = [], []
        for nodes in self.levels:
            first = at - at % ARITY
            left.append("".join(nodes[first:at]))
            right.append("".join(nodes[at + 1 : first + ARITY]))
            at //= ARITY
        return left, right

    def fold(self, at: int, node: str, right: list[str]) -> str:
        """The top hash with ``node`` in place ``at``; ``right`` holds the siblings to the right."""
        for states, after in zip(self._states, right):
            node = _resume(states[at], node, after)
            at //= ARITY
        return node


def _resume(state, node: str, after: str) -> str:
    state = state.copy()
    state.update((node + after).encode())
    return state.hexdigest()


def _each_block(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The rows of one block after another; they arrive in order, and a block may span batches."""
    rows: list[dict] = []
    key = None
    for batch in batches:
        for row in batch.to_pylist():
            if (row["tree"], row["block"]) != key:
                if rows:
                    yield rows
                key, rows = (row["tree"], row["block"]), []
            rows.append(row)
    if rows:
        yield rows


def _by_block(rows: DataFrame, work: Callable[[list[dict]], Iterator[tuple]], schema: str) -> DataFrame:
    """``work`` on every block's rows, in the order of their places."""
    names = [field.split(" ", 1)[0] for field in schema.split(", ")]
    target = rows.sparkSession.createDataFrame([], schema).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(target)
        for block in _each_block(batches):
            found = list(work(block))
            yield pa.RecordBatch.from_pylist([dict(zip(names, f)) for f in found], schema=arrow)

    return rows.repartition("tree", "block").sortWithinPartitions("tree", "block", "pos").mapInArrow(run, schema)


def _with_block(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("pos") / BLOCK))


def _tops(block: list[dict]) -> Iterator[tuple]:
    first = block[0]
    yield first["tree"], _above(first["size"]), first["block"], Block([r["hash"] for r in block], _height(first["size"])).top


def _tiers(nodes: DataFrame, largest: int) -> list[DataFrame]:
    """The nodes at the foot of the blocks, then those that the blocks give, until each tree has one.

    ``largest`` is the size of the largest tree, which is the last to come down to one node.
    """
    tiers = [nodes]
    while largest > 1:
        tiers.append(_by_block(_with_block(tiers[-1]).select("tree", "block", "size", "pos", "hash"), _tops, _NODE).checkpoint())
        largest = _above(largest)
    return tiers


def _passed_down(block: list[dict]) -> Iterator[tuple]:
    """Every node's path to the root, from the path of its block, which comes first."""
    above, nodes = block[0], block[1:]
    tree = Block([r["hash"] for r in nodes], _height(nodes[0]["size"]))
    for at, row in enumerate(nodes):
        left, right = tree.siblings(at)
        yield row["tree"], row["pos"], above["subroot"], left + above["left"], right + above["right"]


def _proofs(block: list[dict]) -> Iterator[tuple]:
    """Every document's proof, and the root that its present leaf leads to."""
    above, nodes = block[0], block[1:]
    tree = Block([r["hash"] for r in nodes], _height(nodes[0]["size"]))
    higher = "".join(a + b for a, b in zip(above["left"], above["right"])).encode()
    states = [hashlib.sha256(before.encode()) for before in above["left"]]
    for at, row in enumerate(nodes):
        left, right = tree.siblings(at)
        proof = hashlib.sha256("".join([a + b for a, b in zip(left, right)]).encode())
        proof.update(higher)
        folded = tree.fold(at, row["present"], right)
        for state, after in zip(states, above["right"]):
            folded = _resume(state, folded, after)
        yield row["doc_id"], row["hash"], above["subroot"], proof.hexdigest(), folded


def _below(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """The nodes of each block behind the row with the block's path."""
    heads = paths.select("tree", F.col("pos").alias("block"), F.lit(-1).cast("long").alias("pos"), "subroot", "left", "right")
    return _with_block(nodes).unionByName(heads, allowMissingColumns=True)


def document_proofs(docs: DataFrame, present_text: Column | None = None) -> DataFrame:
    """Every document's leaf, proof and root, and the root that its present text leads to.

    ``present_text`` gives the text as it is found now, if that may differ from the one
    the manifest was made of. ``verified`` tells whether it still leads to the root.
    Returns ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``.
    """
    present = leaf_hash(text=present_text) if present_text is not None else leaf_hash()
    leaves = docs.select("doc_id", "lang", leaf_hash().alias("hash"), present.alias("present")).checkpoint()
    order = [F.col("lang").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), F.col("hash"), F.col("present")]
    numbered = number_sorted_rows(leaves, order, "row_no")
    # Written, so that Spark knows how small this table is and doesn't deal the documents out by language to join it.
    run = RunFolder(docs.sparkSession, scratch_dir(docs.sparkSession, "manifest"))
    languages = run.write(numbered.groupBy(F.col("lang").alias("_lang")).agg(F.min("row_no").alias("tree"), F.count("*").alias("size")), "languages")
    largest, count = languages.agg(F.coalesce(F.max("size"), F.lit(0)), F.count("*")).first()
    documents = numbered.join(languages, F.col("lang").eqNullSafe(F.col("_lang"))).select(
        "tree", "size", (F.col("row_no") - F.col("tree")).alias("pos"), "hash", "doc_id", "present"
    )
    lower = _tiers(documents, largest)
    # Languages follow each other in the order of their first rows.
    subroots = number_sorted_rows(lower[-1].select("tree", "hash"), [F.col("tree")], "place").withColumnRenamed("tree", "language")
    upper = _tiers(subroots.select(F.lit(0).cast("long").alias("tree"), F.lit(count).alias("size"), (F.col("place") - 1).alias("pos"), "hash"), count)
    top = upper[-1].first()
    root = top["hash"] if top else None

    none = F.array().cast("array<string>")
    paths = upper[-1].select("tree", "pos", F.lit(None).cast("string").alias("subroot"), none.alias("left"), none.alias("right"))
    for nodes in reversed(upper[:-1]):
        paths = _by_block(_below(paths, nodes), _passed_down, _PATH)
    places = subroots.select("language", (F.col("place") - 1).alias("pos"), "hash")
    paths = paths.join(places, "pos").select(F.col("language").alias("tree"), F.lit(0).cast("long").alias("pos"), F.col("hash").alias("subroot"), "left", "right")
    for nodes in reversed(lower[1:-1]):
        paths = _by_block(_below(paths, nodes), _passed_down, _PATH)
    proofs = _by_block(_below(paths, documents), _proofs, _PROOF.format(docs.schema["doc_id"].dataType.simpleString()))
    return proofs.select(
        "doc_id", "leaf", "subroot", F.lit(root).cast("string").alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == F.lit(root)).alias("verified")
    )
