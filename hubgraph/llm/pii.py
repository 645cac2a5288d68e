"""Personal data in texts: spans found by patterns, confirmed by checksums and context.

Four base kinds (e-mail addresses, IP addresses, card numbers, phone numbers) count when
their format and, for cards, the Luhn checksum hold. Two more kinds are added: bank
account numbers (IBAN) that pass the mod-97 check, and United States social security
numbers, which have no checksum and so need a context word nearby. Every span carries a
score: its kind's base score, raised when a context word stands close before it.

Everything runs as Spark expressions. Patterns use possessive quantifiers and start only
where a match can begin, so their time stays linear in the text's length, and running
positions are summed in blocks, so texts with very many matches stay cheap too.

Positions are code points, the end exclusive. Null and empty texts have no spans. Rows
are handled one by one: repeated rows, null ids and extra columns are fine.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hubgraph.sources.tables import read_table

#: Code points before a match that are searched for context words.
CONTEXT_CHARS = 40
#: Spans below this score are dropped.
MIN_SCORE = 0.5
#: Matches whose positions are summed together.
BLOCK = 256

LOCAL = "A-Za-z0-9._%+-"
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(match: Column) -> Column:
    """Whether the digits in ``match`` pass the Luhn checksum."""
    digits = F.split(F.reverse(_digits(match)), "")
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise((2 * d.cast("int")) % 10 + F.floor(2 * d.cast("int") / 10).cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def passes_mod97(match: Column) -> Column:
    """Whether an IBAN leaves remainder 1 after its country and check digits move to the end."""
    compact = F.regexp_replace(match, " ", "")
    moved = F.split(F.concat(F.substr(compact, F.lit(5)), F.left(compact, F.lit(4))), "")
    value = F.transform(moved, lambda c: F.when(c.rlike("[A-Z]"), F.ascii(c) - 55).otherwise(F.ascii(c) - 48))
    return F.aggregate(value, F.lit(0), lambda rest, v: (rest * F.when(v > 9, 100).otherwise(10) + v) % 97) == 1


@dataclass(frozen=True)
class Kind:
    """``hint`` is a cheap test that a text may hold a match at all."""

    name: str
    pattern: str
    hint: str
    context: str
    score: float
    valid: object = None


KINDS = (
    # A match starts where a run of address characters does, or right after the last match.
    Kind("email", rf"(?:(?<![{LOCAL}])|\G)[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", "mail|contact|write to", 0.9),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", ".", "ip|address|host|server", 0.6, lambda m: m.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")),
    # Runs of fewer digits hold no card number, wherever one starts in them.
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){13,}+", "", "card|visa|credit|payment", 0.8, lambda m: (F.length(_digits(m)) <= 19) & passes_luhn(m)),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", "phone|call|tel|mobile", 0.7, lambda m: F.length(_digits(m)).between(10, 15)),
    Kind("iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", "", "iban|account|bank", 0.9, passes_mod97),
    Kind("ssn", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", "-", "ssn|social security|social sec", 0.3),
)
BASE_KINDS = ("email", "ip", "card", "phone")
CONTEXT_BONUS = 0.3


def _located(text: Column, kind: Kind, order: int) -> Column:
    """All matches of a kind as structs of start, end, score and the matched text."""
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    gaps = F.split(text, kind.pattern, -1)
    pieces = F.zip_with(
        matches, F.slice(gaps, 1, F.size(gaps) - 1),
        lambda m, gap: F.struct(F.length(gap).alias("gap"), F.length(m).alias("length"), m.alias("match"), F.right(gap, F.lit(CONTEXT_CHARS)).alias("before")),
    )

    def last_chars(*texts: Column) -> Column:
        return F.right(F.concat(*texts), F.lit(CONTEXT_CHARS))

    def placed(block: Column, start: Column) -> Column:
        def step(state: Column, piece: Column) -> Column:
            at = state["end"] + piece["gap"]
            before = last_chars(state["before"], piece["before"])
            span = F.struct(
                at.alias("start"), F.lit(order).alias("order"), (at + piece["length"]).alias("end"),
                (F.lit(kind.score) + F.when(F.lower(before).rlike(rf"\b(?:{kind.context})"), CONTEXT_BONUS).otherwise(0.0)).alias("score"), piece["match"].alias("match"),
            )
            return F.struct((at + piece["length"]).alias("end"), last_chars(before, piece["match"]).alias("before"), F.concat(state["spans"], F.array(span)).alias("spans"))

        none = F.array().cast("array<struct<start:int,order:int,end:int,score:double,match:string>>")
        return F.aggregate(block, F.struct(start["end"].alias("end"), start["before"].alias("before"), none.alias("spans")), step, lambda state: state["spans"])

    def in_blocks(all_pieces: Column) -> Column:
        firsts = F.sequence(F.lit(0), F.floor((F.size(all_pieces) - 1) / BLOCK).cast("int"))
        blocks = F.transform(firsts, lambda i: F.slice(all_pieces, i * BLOCK + 1, F.lit(BLOCK)))
        lengths = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda total, p: total + p["gap"] + p["length"]))
        starts = F.aggregate(lengths, F.array(F.lit(0)), lambda sums, n: F.concat(sums, F.array(F.element_at(sums, -1) + n)))
        # A full block is longer than the context, so what stands before the next one lies within it.
        tails = F.transform(blocks, lambda b: F.aggregate(b, F.lit(""), lambda tail, p: last_chars(tail, p["before"], p["match"])))
        begins = F.zip_with(starts, F.concat(F.array(F.lit("")), tails), lambda end, before: F.struct(end.alias("end"), before.alias("before")))
        return F.flatten(F.zip_with(blocks, F.slice(begins, 1, F.size(blocks)), placed))

    spans = F.get(F.transform(F.array(pieces), in_blocks), F.lit(0))
    wanted = F.filter(spans, lambda s: (s["score"] >= MIN_SCORE) & (kind.valid(s["match"]) if kind.valid else F.lit(True)))
    found = text.rlike(kind.pattern) if not kind.hint else text.contains(kind.hint) & text.rlike(kind.pattern)
    return F.when(found, wanted)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``, an array of kind, start, end and score in text order, for every row."""
    text = F.coalesce(F.col("text"), F.lit(""))
    located = docs.select("doc_id", *(_located(text, kind, i).alias(kind.name) for i, kind in enumerate(KINDS)))
    none = F.array().cast("array<struct<start:int,order:int,end:int,score:double,match:string>>")
    spans = F.array_sort(F.concat(*(F.coalesce(F.col(k.name), none) for k in KINDS)))
    names = F.array(*(F.lit(k.name) for k in KINDS))
    named = F.transform(spans, lambda s: F.struct(F.get(names, s["order"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["score"].alias("score")))
    return located.select("doc_id", named.alias("spans"))


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data, and how many spans of each base kind."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(written(of(*BASE_KINDS)), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
