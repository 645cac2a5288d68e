"""The document manifest and conversation repair against plain versions, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from hubgraph.llm import conversation_repair, merkle


@pytest.fixture()
def small_limits(monkeypatch):
    """Small blocks and buffers, so that few rows fill several; the modules travel to the workers with them."""
    monkeypatch.setattr(merkle, "LEVELS", 1)
    monkeypatch.setattr(merkle, "BLOCK", 8)
    monkeypatch.setattr(conversation_repair, "HELD", 8)
    for module in (merkle, conversation_repair):
        cloudpickle.register_pickle_by_value(module)
    yield
    for module in (merkle, conversation_repair):
        cloudpickle.unregister_pickle_by_value(module)


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The top hash, and for each leaf what stands left and right of it on the way there."""
    around, places, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for k, at in enumerate(places):
            first = at - at % 8
            around[k].append((nodes[first:at], nodes[at + 1 : first + 8]))
            places[k] = at // 8
        nodes = [sha(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], around


def plain_proofs(rows, present):
    def leaf(row):
        return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    languages = {}
    for row in rows:
        languages.setdefault(row[2], []).append(row)
    names = sorted(languages, key=lambda v: (v is not None, (v or "").encode()))
    trees = []
    for name in names:
        languages[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees.append(plain_tree([leaf(r) for r in languages[name]]))
    root, above = plain_tree([t[0] for t in trees])
    found = []
    for name, (subroot, around), higher in zip(names, trees, above):
        for row, path in zip(languages[name], around):
            node, proof = leaf((*row[:4], present(row[4]))), []
            for left, right in path + higher:
                node = sha(*left, node, *right)
                proof += left + right
            found.append((row[0], leaf(row), subroot, root, sha(*proof), node, node == root))
    return sorted(found, key=str)


def test_manifest_matches_a_plain_tree(spark, small_limits):
    rows = [(i, "s" if i % 3 else None, lang, i * 2, f"Text {i}é") for lang, n in (("de", 70), (None, 9), ("en", 1)) for i in range(n)]
    rows += [(None, None, "fr", None, None), (5, "s", "fr", 1, ""), (5, "s", "fr", 1, ""), (5, "t", "fr", 1, "X " * 9000)]
    docs = spark.createDataFrame([(*r, "extra") for r in rows], "doc_id long, source string, lang string, n_chars long, text string, hash string")
    found = merkle.document_proofs(docs, F.translate("text", "TX", "tx")).collect()
    assert sorted(map(tuple, found), key=str) == plain_proofs(rows, lambda t: t and t.replace("T", "t").replace("X", "x"))
    assert all(r["verified"] for r in merkle.document_proofs(docs).collect())
    assert merkle.document_proofs(docs.limit(0)).count() == 0


def test_one_document_is_its_own_root(spark):
    docs = spark.createDataFrame([(1, None, None, None, "a")], "doc_id long, source string, lang string, n_chars long, text string")
    (row,) = merkle.document_proofs(docs).collect()
    assert row["leaf"] == row["subroot"] == row["root"] == sha("1:1", "-", "-", "-", "1:a") and row["proof_sha256"] == sha("")


def test_documents_are_not_dealt_out_by_language(spark):
    # Nearly all of these made-up documents have one language, which a join by language would give to one task.
    docs = spark.range(5000).selectExpr("id AS doc_id", "'s' AS source", "if(id % 100 = 0, NULL, 'en') AS lang", "1 AS n_chars", "repeat(string(id), 20) AS text")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "20k")  # as small beside these documents as the usual limit is beside a large table
    try:
        plan = merkle.document_proofs(docs)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
    joins = [line for line in plan.splitlines() if "Join" in line and "lang" in line]
    assert joins and all("BroadcastHashJoin" in line for line in joins)


def plain_repair(rows):
    """Faults and the cheapest repair of turns in order, by trying edits in the order of cost and letters."""
    seen, faults = set(), []
    for role, text in rows:
        end = text.rstrip(conversation_repair.SPACES)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
        seen.add((role, text))
    after = {"": "su", "s": "u", "u": "a", "a": "u"}
    heap = [(0, "", 0, "", ())]
    while True:
        cost, audit, at, state, out = heapq.heappop(heap)
        if at == len(rows) and state in ("", "a"):
            return [faults.count(f) for f in ("blank", "duplicate", "truncated")], cost, audit, sha("\n".join(out))
        expected = "assistant" if state == "u" else "user"
        if audit.count("I") < len(rows) + 2:
            heapq.heappush(heap, (cost + 2, audit + "I", at, expected[0], (*out, f"{expected}:")))
        if at < len(rows):
            role, text = rows[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, state, out))
            if faults[at] in ("", "truncated"):
                cost += faults[at] == "truncated"
                heapq.heappush(heap, (cost + 2, audit + "R", at + 1, expected[0], (*out, f"{expected}:{text}")))
                if role[:1] and role[0] in after[state]:
                    heapq.heappush(heap, (cost, audit + "K", at + 1, role[0], (*out, f"{role}:{text}")))


def test_repairs_match_an_exhaustive_search(spark, small_limits):
    rnd = random.Random(2)
    roles, texts = ["user", "assistant", "system", "tool", "user", "assistant"], ["a.", "b", "c!", " \n", "d?", "e."]
    talks = {i: [(rnd.choice(roles), rnd.choice(texts)) for _ in range(rnd.randint(1, 6))] for i in range(300)}
    rows = [(i, 2 * t, *turn, 0) for i, talk in talks.items() for t, turn in enumerate(talk)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, repeated int").repartition(5)
    found = {r["conv_id"]: r for r in conversation_repair.repair_conversations(turns).collect()}
    assert len(found) == len(talks)
    for i, talk in talks.items():
        r = found[i]
        assert ([r["blank"], r["duplicate"], r["truncated"]], r["cost"], r["audit"], r["repaired_sha256"]) == plain_repair(talk)
        assert r["gaps"] == len(talk) - 1
        assert r["illegal"] == sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(talk, talk[1:]))


def test_odd_conversations(spark):
    rows = [(None, None, None, None), (2**60 + 1, 1, "user", "a."), (7, None, "user", "Hi."), (7, 4, "assistant", "Yes."), (7, 4, "assistant", "Yes.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    named = spark.createDataFrame([(9,), (7,), (9,)], "conv_id long")
    found = {r[0]: tuple(r)[1:] for r in conversation_repair.repair_conversations(turns, named).collect()}
    assert found == {
        None: (0, 1, 0, 0, 0, 3, "D", sha("")),
        2**60 + 1: (0, 0, 0, 0, 0, 2, "KI", sha("user:a.\nassistant:")),
        7: (0, 0, 1, 0, 1, 3, "KKD", sha("user:Hi.\nassistant:Yes.")),
        9: (0, 0, 0, 0, 0, 0, "", sha("")),
    }
    assert conversation_repair.repair_conversations(turns.limit(0)).count() == 0


def test_long_conversation_spans_batches(spark):
    turns = spark.range(0, 50_000, 1, 4).select(
        F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
        F.concat(F.col("id").cast("string"), F.lit(".")).alias("text"),
    )
    (row,) = conversation_repair.repair_conversations(turns).collect()
    assert row["cost"] == 0 and row["audit"] == "K" * 50_000
    assert row["repaired_sha256"] == sha("\n".join(f"{'assistant' if i % 2 else 'user'}:{i}." for i in range(50_000)))
