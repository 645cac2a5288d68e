"""Document operators against plain Python versions, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hubgraph.llm import exact_dedup, line_dedup, mixing, ngram_join, pii, toxicity, word_bpe


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_exact_copies(odd_docs, no_docs):
    # Small blocks, so that long texts take several levels of names.
    named = exact_dedup.name_texts(odd_docs, block_chars=7).collect()
    names = {}
    for r in named:
        names.setdefault((r["level"], r["name"]), set()).add(r["text_sha256"])
    assert len(named) == 10 and all(len(s) == 1 for s in names.values())
    assert len(names) == len({r["text_sha256"] for r in named})
    kept = [r["doc_id"] for r in exact_dedup.drop_duplicates(odd_docs).collect()]
    assert sorted(map(str, kept)) == ["2", "3", "5", "7", "8", "9", "None"]
    assert exact_dedup.duplicate_groups(no_docs).count() == 0


def test_near_copies(odd_docs, no_docs):
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.near_duplicate_components(odd_docs).collect()}
    assert found[1] == found[2] == found[3] == (56, 1)
    assert found[4] == (0, 4) and found[7] == (0, 7) and found[9] == (56, 9) and found[None] == (1, None)
    kept = [r["doc_id"] for r in ngram_join.drop_near_duplicates(odd_docs).collect()]
    assert sorted(map(str, kept)) == ["1", "4", "5", "7", "8", "9", "None"]
    assert ngram_join.near_duplicate_components(no_docs).count() == 0


def test_near_copies_match_all_pairs(spark, small_tables_dir):
    docs = spark.read.parquet(os.path.join(small_tables_dir, "documents.parquet"))
    sets = {r["doc_id"]: set(ngram_join.ngram_hashes(r["text"]).tolist()) for r in docs.collect()}
    part = {i: i for i in sets}
    for a in sorted(sets):
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and shared * 100 >= 75 * len(sets[a] | sets[b]) and part[a] != part[b]:
                low, high = sorted((part[a], part[b]))
                part = {i: low if p == high else p for i, p in part.items()}
    assert rows(ngram_join.near_duplicate_components(docs)) == sorted(((i, len(sets[i]), part[i]) for i in sets), key=str)


def test_repeated_lines(spark, no_docs):
    docs = spark.createDataFrame([(i, f" Same Line\t\n{i}\n\nsame line") for i in range(3)] + [(9, None)], "doc_id long, text string")
    found = {r["doc_id"]: (r["kept_text"], r["n_lines"], r["n_dropped"]) for r in line_dedup.drop_repeated_lines(docs, min_docs=3).collect()}
    assert found[1] == ("1\n", 4, 2) and found[9] == ("", 1, 0)
    assert line_dedup.drop_repeated_lines(docs, min_docs=4).agg(F.sum("n_dropped")).first()[0] == 0
    assert line_dedup.drop_repeated_lines(no_docs).count() == 0


def test_mix_meets_targets(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1), (1, 0), (None, 1)], "doc_id long, quality int")
    mixed = mixing.mixed_documents(odd_docs, labels)
    assert mixed.columns == odd_docs.columns
    # Documents are whole, so each source is off its target by half of its longest document at most.
    rows_in = [(r["source"], r["text"], len((r["text"] or "").split())) for r in odd_docs.collect()]
    texts = {t for _, t, _ in rows_in}
    sizes = [(r["source"], len(r["text"].split())) for r in mixed.collect() if r["text"] in texts]
    assert len(sizes) == mixed.count()
    targets = mixing.mix(odd_docs.withColumns({"size": mixing.word_count(F.col("text")), "tie": F.lit(0), "quality": F.lit(1.0)}))
    for source, target in {(r["source"], r["target"]) for r in targets.collect()}:
        longest = max(n for s, _, n in rows_in if s == source)
        assert abs(sum(n for s, n in sizes if s == source) - target) <= longest / 2 + 1
    assert rows(mixed) == rows(mixing.mixed_documents(odd_docs, labels))
    assert mixing.mixed_documents(no_docs, labels).count() == 0


def test_bpe_matches_the_tokenizers_library(odd_docs):
    spec = word_bpe.read_vocabulary()
    theirs = Tokenizer.from_str(spec)
    texts = [r["text"] or "" for r in odd_docs.collect()] + ["Don't STOP, ΑΣ ½ 👩‍👧 \x1c<|endoftext|>naïve antidisestablishmentarianism!!"]
    ours = word_bpe.load(spec)
    for text in texts:
        ids = theirs.encode(text, add_special_tokens=False).ids
        decoded = theirs.decode(ids, skip_special_tokens=False)
        assert ours.encode(text) == ids and ours.decode(ids) == decoded
        assert ours.digest(text) == (len(ids), *(hashlib.sha256(t.encode()).hexdigest() for t in (" ".join(map(str, ids)), decoded)))
    assert word_bpe.encode_documents(odd_docs, spec).count() == 10


def test_encoder_remembers_a_bounded_number_of_words(monkeypatch):
    monkeypatch.setattr(word_bpe, "REMEMBERED_IDS", 5)
    spec = word_bpe.read_vocabulary()
    ours = word_bpe.WordBpe(spec)
    text = "Unforgettably, seventeen hydrologists re-measured the Thames' tributaries; nobody'd anticipated such extraordinary findings"
    assert ours.encode(text) == Tokenizer.from_str(spec).encode(text, add_special_tokens=False).ids
    assert len(ours._fits) <= 5


def test_personal_data(spark, odd_docs):
    # Invented addresses and well-known test numbers.
    text = "é Mail a.b@c.de_x@y.zz, 4111 1111 1111 1111 or 4111 1111 1111 1112, +1 (255) 555-8013, 1.2.3.4.5.6.7.300, GB82 WEST 1234 5698 7654 32, SSN: 123-45-6789"
    docs = spark.createDataFrame([(1, text), (2, "x@y.zz " * 3000), (3, "123-45-6789")], "doc_id long, text string")
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in pii.find_personal_data(docs).collect()}
    assert [(k, text[a:b]) for k, a, b in found[1]] == [
        ("email", "a.b@c.de"), ("email", "_x@y.zz"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (255) 555-8013"), ("ip", "1.2.3.4"),
        ("iban", "GB82 WEST 1234 5698 7654 32"), ("ssn", "123-45-6789"),
    ]
    assert found[2] == [("email", m.start(), m.end()) for m in re.finditer("x@y.zz", "x@y.zz " * 3000)] and found[3] == []
    assert all(r["spans"] == [] for r in pii.find_personal_data(odd_docs).collect())


def test_personal_data_in_lists(spark):
    # Well-known invalid numbers, in lists made up for the test; the last text has more of them than are located together.
    texts = ["SSN: 078-05-1120, 219-09-9999", "SSN 078-05-1120" + " " * 40 + "219-09-9999", "219-09-9999 " * 255 + "ssn 078-05-1120 219-09-9999"]
    found = pii.find_personal_data(spark.createDataFrame(enumerate(texts), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [[(s["start"], s["end"]) for s in r["spans"]] for r in found] == [[(5, 16), (18, 29)], [(4, 15)], [(3064, 3075), (3076, 3087)]]


def test_clause_patterns():
    grammar = toxicity.Grammar(dict.fromkeys(toxicity.INSULTS, 3.0), {})
    texts = {
        "idiot": "insult", "you are an idiot": "aimed", "you are not an idiot": "negated", "he said you are an idiot": "reported",
        "they kill time": "armed", "i kill you": "armed", "not so very much an idiot": "insult",
    }
    assert {t: "".join(grammar.match(t)) for t in texts} == texts
    assert grammar.match("kill the process") == {} and not any(grammar.features(None))


def test_the_grammar_decides(spark):
    # Made-up remarks: the same insults, meant in the toxic ones, negated or reported in the clean ones.
    people = "driver boss cook judge baker clerk miner nurse pilot tailor".split()
    subjects = [f"{a} {b}" for a in people for b in "today again indeed surely really always often maybe".split()]
    meant = [f"{s}: you {w}" for s in subjects for w in ("idiot", "moron", "flumph")]
    harmless = [f"{s} is {how} {w}" for s in subjects for how, w in (("not an", "idiot"), ("never a", "flumph"), ("kind and he said", "moron"))]
    texts = [(t, 1) for t in meant] + [(t, 0) for t in harmless]
    docs = spark.createDataFrame([(i, t, toxic) for i, (t, toxic) in enumerate(texts)], "doc_id long, text string, toxic int")
    learn, ask = docs.where("doc_id % 4 <> 0"), [t for i, t in enumerate(texts) if i % 4 == 0]
    right = {}
    for name, machines in (("grammar", toxicity.MACHINES), ("word list", ())):
        grammar = toxicity.fit_grammar(learn, learn.select("doc_id", "toxic"), machines=machines)
        right[name] = sum((grammar.score(t) >= 0.5) == toxic for t, toxic in ask)
    assert right["grammar"] == len(ask) and right["word list"] < 0.8 * len(ask)


def test_toxicity(spark, tables_dir, odd_docs):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    scores = toxicity.score_toxicity(odd_docs, toxicity.fit_grammar(odd_docs, labels), ["doc_id"]).collect()
    assert len(scores) == 10 and all(r["toxic_score"] < 0.5 for r in scores)
    known = spark.read.parquet(os.path.join(tables_dir, "labels.parquet"))
    held_out = toxicity.document_toxicity(spark, tables_dir).where("held_out").join(known, "doc_id")
    assert held_out.where("predicted = toxic").count() >= 0.9 * held_out.count()
