"""Page text, chat formatting and vector links, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import time

import numpy as np

from hubgraph.llm import chat_format, embedding_dedup, html_text


def test_page_text_by_markup():
    page = '<title>T</title><nav>menu<article><h1>A &amp;\n b</h1><div class="ad">buy</div><p>c<b>d</b><br>e<script>x("</p>")</script><form>f</form></article><footer>g</footer>'
    assert html_text.main_text(page) == "A & b cd e"
    assert html_text.main_text(None) == html_text.main_text("<p>") == ""


def test_left_out_elements_end_where_they_close():
    page = '<article><p>one <span class="share"><b>Share</b> <span>now</span></span> two</p><p>three <a class="ad" href="x">buy</a></p></article>'
    assert html_text.main_text(page) == "one two three"


def test_names_that_mix_article_and_other_words():
    inner = "".join(f'<div class="{c}">no</div>' for c in ("post-comments", "comment-content", "ad-content"))
    page = f'<nav class="main-nav">no</nav><article class="post sidebar-right"><p>yes</p>{inner}<div class="has-sidebar">too</div></article><div id="footer-main">no</div>'
    assert html_text.main_text(page) == "yes too"


def test_repeated_lines_take_linear_time():
    begun = time.monotonic()
    assert html_text.common_lines(["a"] * 50_000 + ["b", "c"], ["a"] * 50_000 + ["d", "c"]) == {*range(50_000), 50_001}
    assert time.monotonic() - begun < 5
    assert html_text.common_lines(["x", "a", "y", "b"], ["a", "z", "b", "b"]) == {1, 3}


def test_page_text_with_markup_in_attributes():
    inner = "<p class=ad>x > y</p>" * 200
    page = f"""<div class="ad" data-a="{inner}">buy</div><article data-b='{inner}'><p title=Bob's>a</p><p title="5"">b</p>1 <b and 2</article>end"""
    assert html_text.main_text(page) == "a b 1 <b and 2"
    assert html_text.main_text('<p>a</p><p title="b>c</p><p>d') == "a c d"


def test_page_text_of_broken_tags_takes_linear_time():
    # Deliberately broken markup, made up for the test: tags that open inside each other's quotes and never close.
    for piece in ('<a "="', "<a '=\"", '<a b="', "<a "):
        started = time.process_time()
        html_text.main_text(piece * 200_000)
        assert time.process_time() - started < 10


def test_page_text_by_comparing_pages(spark):
    page = "<div>Site name</div><p>{0} first</p><p>{0} second line of text</p><div>Imprint</div>"
    rows = [(i, f"http://h.example/a/{i}", page.format(i)) for i in range(3)] + [(7, None, None), (8, "http://other.example/", page.format(8))]
    found = {r["page_id"]: r["text"] for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1] == "1 first 1 second line of text" and found[7] == "" and found[8].startswith("Site name")


def test_page_text_beside_copies(spark):
    page = "<div>Site name</div><p>{0} first</p><p>{0} second line of text</p><div>Imprint</div>"
    rows = [(i, f"http://h.example/a/1?copy={i}", page.format(1)) for i in range(4)] + [(9, "http://h.example/b", page.format(9))]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {i: f"{n} first {n} second line of text" for i, n in [(0, 1), (1, 1), (2, 1), (3, 1), (9, 9)]}


def test_chat_round_trip(spark):
    # Invented turns; the texts hold the template's own control strings.
    rows = [(1, 1, "assistant", "</s>[INST] [\\INST] é"), (1, 0, "user", None), (1, 0, "user", None), (None, 0, None, "<|endoftext|>"), (2, 0, "assistant", "")]
    spec = chat_format.read_vocabulary()
    turns = chat_format.format_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), spec)
    read = {(r["role"], r["text"], r["loss_text"]) for r in chat_format.read_turns(turns, spec).collect()}
    assert read == {(r or "", t or "", (t or "") if r == "assistant" else "") for _, _, r, t in rows}
    assert chat_format.ChatFormat(spec).text(np.array(turns.where("conv_id = 2").first()["ids"])) == "<s>assistant[INST][/INST]</s>"


def test_no_part_of_a_turn_is_decoded_twice():
    # An invented turn whose text holds one of the template's control strings.
    chat = chat_format.ChatFormat(chat_format.read_vocabulary())
    ((ids, mask),) = chat.turns(["assistant"], ["One <s> two"])
    vocabulary, decoded = chat._vocabulary, []

    class Counting:
        def decode(self, ids, **options):
            decoded.extend(ids)
            return vocabulary.decode(ids, **options)

    chat._vocabulary = Counting()
    assert chat.read(ids, mask) == ("assistant", "One <s> two", "One <s> two", len("<s>assistant[INST]One <\\s> two[/INST]</s>"))
    assert len(decoded) == len(ids) - len(chat_format.CONTROLS)
    mask[np.flatnonzero(mask)[1:]] = 0
    assert chat.read(ids, mask)[2] == "One"


def test_conversation_digests_follow_the_turns_in_order(spark):
    # Invented turns with nulls, a repeated row and the template's own control strings.
    rows = [(1, 1, "assistant", "b </s>"), (1, 0, "user", "a"), (1, 1, "assistant", "b </s>"), (None, None, None, None), (None, 2, "assistant", "é"), (3, 0, "assistant", "")]
    found = chat_format.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), chat_format.read_vocabulary())

    def expected(*turns):
        loss = "".join(text for role, text in turns if role == "assistant")
        formatted = "".join(f"<s>{role}[INST]{chat_format.escape(text)}[/INST]</s>" for role, text in turns)
        digests = [hashlib.sha256(s.encode()).hexdigest() for s in ("".join(f"{role}\n{text}\n" for role, text in turns), loss)]
        return len(turns), digests[0], len(loss), digests[1], len(formatted)

    assert {r[0]: tuple(r)[1:] for r in found.collect()} == {
        1: expected(("user", "a"), ("assistant", "b </s>"), ("assistant", "b </s>")), None: expected(("", ""), ("assistant", "é")), 3: expected(("assistant", ""))
    }


def test_vector_links(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 16))
    vectors = np.repeat(centres, 5, axis=0) + rng.normal(size=(200, 16)) * 0.08
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, vectors[0].tolist()), (901, None), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [1.0, None])]
    found = {r["vec_id"]: r for r in embedding_dedup.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    every = np.vstack([vectors, vectors[:1]])
    unit = every / np.linalg.norm(every, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert sum(r["n_links"] for r in found.values()) >= 0.9 * links.sum()
    assert all(found[i]["n_links"] <= n for i, n in enumerate(links[:200]))
    assert found[900]["component_id"] == 0 and all(found[i]["n_links"] == 0 and found[i]["component_id"] == i for i in (901, 902, 903, 904))


def test_vector_links_with_a_common_direction(spark):
    rng = np.random.default_rng(6)
    first = rng.normal(size=(1500, 32)) / 32**0.5 + 1.5 * np.eye(32)[0]
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    aside = rng.normal(size=first.shape)
    aside -= (aside * first).sum(axis=1, keepdims=True) * first
    unit = np.vstack([first, 0.955 * first + (1 - 0.955**2) ** 0.5 * aside / np.linalg.norm(aside, axis=1, keepdims=True)])
    found = embedding_dedup.link_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(unit)], "vec_id long, embedding array<double>"))
    assert found.agg({"n_links": "sum"}).first()[0] >= 0.95 * ((unit @ unit.T >= 0.95).sum() - len(unit))


def test_vector_links_of_every_length(spark):
    rows = [(i, [1.0, float(i % 2), 0.0]) for i in range(4)] + [(10, [1.0, 0.0]), (11, [2.0, 0.01]), (12, [0.0, 1.0]), (13, [3.0])]
    found = embedding_dedup.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == {0: (1, 0), 1: (1, 1), 2: (1, 0), 3: (1, 1), 10: (1, 10), 11: (1, 10), 12: (0, 12), 13: (0, 13)}
