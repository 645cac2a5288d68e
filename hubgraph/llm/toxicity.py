"""Toxicity scoring with a weighted finite-state grammar over clauses.

A lexicon marks the words of a clause as insult, threat, target, negation or
reported speech. A chain of small transducers then reads the marks and writes new ones: an
insult after a target is aimed, one shortly after a negation is negated, one after a
reporting verb is reported, and a threat counts only in a clause with a target. A text's
features are the weights of its matches by pattern and its strongest clause. A logistic
curve with a weight for each pattern, learned from labelled documents, turns them into a probability.

The insult lexicon is a short general list plus words and word beginnings learned from the same
documents, from clauses that assert them: "not an idiot" says nothing about the word.

Null and empty texts have no clauses and get the score of a document without any
match. Rows are scored one by one: repeated rows, null ids and extra columns are fine.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubgraph.sources.tables import read_table

INSULTS = "idiot moron imbecile stupid pathetic scum loser worthless clown disgusting trash dumbass bastard bitch".split()
THREATS = "kill hurt shoot stab strangle beat destroy".split()
TARGETS = "you your yours u he she they them these those people du ihr dich tu te toi vous usted ustedes".split()
NEGATIONS = "not no never isn't aren't don't nobody nicht kein keine pas jamais nunca".split()
REPORTING = "said says wrote writes called quoted claimed according sagte dit dijo".split()

WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
CLAUSE_END = re.compile(r"[.!?;:\n]+")
SEED_WEIGHT = 3.0
#: Lengths of the word beginnings that can enter the lexicon; they catch inflected and compound forms.
STEM_LENGTHS = (4, 5, 6)


@dataclass(frozen=True)
class Transducer:
    """``arcs`` maps (state, mark) to (next state, mark written). Other marks stay and follow ``rest``."""

    arcs: dict[tuple[int, str], tuple[int, str]]
    rest: dict[int, int] = field(default_factory=dict)
    backwards: bool = False

    def run(self, marks: list[str]) -> list[str]:
        state, written = 0, []
        for mark in reversed(marks) if self.backwards else marks:
            state, mark = self.arcs.get((state, mark)) or (self.rest.get(state, state), mark)
            written.append(mark)
        return written[::-1] if self.backwards else written


# State 3 follows a negation; each other word moves it back towards 0.
NEGATED = Transducer(
    {(s, "negation"): (3, "negation") for s in range(4)} | {(s, m): (s - 1, "negated") for s in (1, 2, 3) for m in ("insult", "threat")},
    {3: 2, 2: 1, 1: 0},
)
REPORTED = Transducer({(0, "reporting"): (1, "reporting"), (1, "insult"): (1, "reported"), (1, "threat"): (1, "reported")})
AIMED = Transducer({(0, "target"): (1, "target"), (1, "insult"): (1, "aimed"), (1, "threat"): (1, "armed")})
# Finds the targets that follow a threat.
ARMED = Transducer({(0, "target"): (1, "target"), (1, "threat"): (1, "armed")}, backwards=True)
MACHINES = (NEGATED, REPORTED, AIMED, ARMED)

#: The marks that count, and whether a text asserts what they mark.
PATTERNS = {"insult": True, "aimed": True, "armed": True, "negated": False, "reported": False}
#: Logistic weights where labels say nothing: the constant, the patterns in order, and the strongest clause.
PRIOR = (-4.0, 1.0, 1.25, 1.0, 0.0, 0.0, 1.0)

ROLES = {w: role for role, listed in (("target", TARGETS), ("negation", NEGATIONS), ("reporting", REPORTING), ("threat", THREATS)) for w in listed}


@dataclass
class Grammar:
    """``words`` and ``stems`` give insult weights; ``curve`` the logistic weights in the order of ``PRIOR``."""

    words: dict[str, float]
    stems: dict[str, float]
    curve: tuple[float, ...] = PRIOR
    machines: tuple[Transducer, ...] = MACHINES

    def __post_init__(self) -> None:
        self._finder = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_finder": None}  # each worker builds its own automaton

    def _weight(self, word: str) -> float:
        return max([self.words.get(word, 0.0), *(self.stems.get(word[:n], 0.0) for n in STEM_LENGTHS)])

    def match(self, clause: str) -> dict[str, float]:
        """The weights of a clause's matches, summed by pattern."""
        words = WORD.findall(clause)
        weights = [SEED_WEIGHT if ROLES.get(w) == "threat" else 0.0 if w in ROLES else self._weight(w) for w in words]
        if not any(weights):
            return {}
        marks = [ROLES.get(w) or ("insult" if weight else "other") for w, weight in zip(words, weights, strict=True)]
        for machine in self.machines:
            marks = machine.run(marks)
        found: dict[str, float] = {}
        for mark, weight in zip(marks, weights, strict=True):
            if weight and mark in PATTERNS:
                found[mark] = found.get(mark, 0.0) + weight
        return found

    def features(self, text: str | None) -> list[float]:
        """The damped weight of each pattern in a text, and that of the strongest clause."""
        if self._finder is None:
            self._finder = ahocorasick.Automaton()
            for term in {*self.words, *self.stems, *THREATS}:
                self._finder.add_word(term, term)
            self._finder.make_automaton()
        low = (text or "").lower()
        sums, top = dict.fromkeys(PATTERNS, 0.0), 0.0
        if next(self._finder.iter(low), None) is not None:
            for clause in CLAUSE_END.split(low):
                found = self.match(clause)
                for pattern, weight in found.items():
                    sums[pattern] += weight
                top = max(top, sum(w for p, w in found.items() if PATTERNS[p]))
        return [math.log1p(v) for v in (*sums.values(), top)]

    def score(self, text: str | None) -> float:
        constant, *weights = self.curve
        return 1 / (1 + math.exp(-max(-500.0, constant + sum(w * x for w, x in zip(weights, self.features(text), strict=True)))))


def _terms(text: str | None, machines: tuple[Transducer, ...]) -> set[str]:
    """The words that a text asserts, and their beginnings marked with a star."""
    asserted: set[str] = set()
    for clause in CLAUSE_END.split((text or "").lower()):
        words = WORD.findall(clause)
        marks = [ROLES.get(w, "insult") for w in words]
        if "negation" in marks or "reporting" in marks:
            for machine in machines:
                marks = machine.run(marks)
        asserted.update(w for w, m in zip(words, marks, strict=True) if w not in ROLES and PATTERNS.get(m))
    return asserted | {w[:n] + "*" for w in asserted for n in STEM_LENGTHS if len(w) >= n}


def _fingerprint(texts: pd.Series) -> pd.Series:
    """The smallest hash of a text's word triples; near copies mostly share it."""
    def smallest(text: str | None) -> int:
        words = (text or "").lower().split()
        triples = (" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2)))
        return min(xxhash.xxh3_64_intdigest(t) for t in triples) >> 1

    return texts.map(smallest)


def fit_curve(features: np.ndarray, toxic: np.ndarray, ridge: float = 0.05, steps: int = 40) -> tuple[float, ...]:
    """Logistic regression by Newton steps; the ridge draws weights to ``PRIOR`` and keeps separable data finite."""
    x, prior = np.column_stack([np.ones(len(features)), features]), np.array(PRIOR)
    w = prior.copy()
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w -= np.linalg.solve(hessian, x.T @ (p - toxic) + ridge * (w - prior))
    return tuple(float(v) for v in w)


def fit_grammar(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 20_000,
    min_share: float = 0.01,
    min_docs: int = 4,
    min_ratio: float = 20.0,
    machines: tuple[Transducer, ...] = MACHINES,
) -> Grammar:
    """Learn lexicon weights and the curve from ``labels(doc_id, toxic)``.

    Training uses at most ``max_labelled`` labelled documents, picked by a hash of
    their id. A word or beginning enters the lexicon if it occurs in ``min_share``
    of the toxic ones (``min_docs`` at least) and is ``min_ratio`` times as frequent
    there as in clean ones. Near copies count once. A repeated id is toxic if any of
    its labels is. Without labels the general lists and the default curve remain.
    """
    picked = (
        labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
        .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id")).limit(max_labelled)
    )
    sample = (
        docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
        .withColumn("like", F.pandas_udf(_fingerprint, "long")("text"))
        .dropDuplicates(["like", "toxic"]).select("text", "toxic")
        .checkpoint()
    )
    size = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic_n, clean_n = size.get(1, 0), size.get(0, 0)
    grammar = Grammar(dict.fromkeys(INSULTS, SEED_WEIGHT), {}, machines=machines)
    if not toxic_n or not clean_n:
        return grammar

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter(), Counter()
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
                counts[toxic > 0].update(_terms(text, machines))
            terms = list(counts[0] | counts[1])
            columns = [pa.array(terms, pa.string()), *(pa.array([c[t] for t in terms], pa.int64()) for c in reversed(counts))]
            yield pa.RecordBatch.from_arrays(columns, ["term", "toxic_docs", "clean_docs"])

    odds = F.log((F.col("t") + 0.5) / (toxic_n + 1)) - F.log((F.col("c") + 0.5) / (clean_n + 1))
    learned = (
        sample.mapInArrow(count_terms, "term string, toxic_docs long, clean_docs long")
        .groupBy("term").agg(F.sum("toxic_docs").alias("t"), F.sum("clean_docs").alias("c"))
        .withColumn("odds", odds)
        .where(((F.col("t") >= max(min_docs, min_share * toxic_n)) & (F.col("odds") >= math.log(min_ratio))) | (F.col("term").isin(INSULTS) & (F.col("c") > 0)))
        .collect()  # at most 1 / min_share terms per word of a toxic text
    )
    for row in learned:
        known, term = (grammar.stems, row["term"][:-1]) if row["term"].endswith("*") else (grammar.words, row["term"])
        known[term] = max(0.0, row["odds"])

    names = [*PATTERNS, "top"]

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [grammar.features(t) for t in batch["text"].to_pylist()]
            columns = [pa.array([r[i] for r in rows], pa.float64()) for i in range(len(names))]
            yield pa.RecordBatch.from_arrays([*columns, batch["toxic"]], [*names, "toxic"])

    scored = sample.mapInArrow(featurise, "".join(f"{n} double, " for n in names) + "toxic int").toPandas()
    grammar.curve = fit_curve(scored[names].to_numpy(), scored["toxic"].to_numpy())
    return grammar


def score_toxicity(docs: DataFrame, grammar: Grammar, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` and ``toxic_score``, from 0 to 1, of the whole text."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(grammar.score).astype("float64")

    return docs.select(*keep, score("text").alias("toxic_score"))


def training_labels(labels: DataFrame) -> DataFrame:
    """The labels outside the held-out fifth of ids."""
    return labels.where(~held_out())


def held_out():
    """Whether a document id belongs to the fifth that is never trained on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score and decision, with the held-out fifth marked."""
    docs = read_table(spark, tables_dir, "documents")
    grammar = fit_grammar(docs, training_labels(read_table(spark, tables_dir, "labels")))
    return score_toxicity(docs, grammar, ["doc_id"]).select(
        "doc_id", held_out().alias("held_out"), F.col("toxic_score").alias("score"), (F.col("toxic_score") >= 0.5).cast("int").alias("predicted")
    )
