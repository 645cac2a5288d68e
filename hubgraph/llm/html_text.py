"""The main text of web pages, by markup and by comparing pages of the same site.

A page is read as lines, one per block element. Lines inside menus, headers, footers,
sidebars, notices, adverts, forms and reader comments are left out. If the page marks its
article, that is the text. Otherwise what templates repeat has to be told apart: each such
page is paired with the page of its host whose URL path is nearest, the lines of both are
aligned by their longest common subsequence, and shared lines are deleted. Pages with equal
lines count as one page here, since a copy can't tell template from text. A page that would
still lose most of its text that way is nearly a copy of its neighbour and keeps it.

Pages are ordered by host and path in one distributed sort of their loose lines only, so a
host of any size is spread over tasks. Null and empty pages give an empty text. Broken
markup never fails: what can't be read as a tag is text. Repeated rows get equal results.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hubgraph.operators.numbering import number_sorted_rows
from hubgraph.session import scratch_dir
from hubgraph.sources.tables import read_table

#: A tag reaches to the first ``>`` outside attribute values. A quote that never closes counts as a plain character.
#: A tag cut off by ``<`` or the page's end is matched too, so that no part of a page is read twice.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe|textarea|select|title)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<attributes>(?:[^<>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s<>\"'][^\s<>]*+)?+)*+)(?P<closed>>?+)"
    r"|<[!?][^>]*+>",
    re.S | re.I,
)
#: Every attribute value, with a name if it is one that tells what an element holds.
ATTRIBUTE = re.compile(r"(\b(?:class|id|role)\s*+)?=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s>]++))", re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements, and words in class, id or role, that hold no article text.
LEFT_OUT = frozenset("nav footer aside form button dialog menu".split())
LEFT_OUT_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus footer login menu modal nav navbar "
    "navigation newsletter notice popup promo related replies respond search share sharing sidebar social sponsored subscribe toolbar widget".split()
)
LAYOUT_NAMES = frozenset("has no with without".split())
MAIN_NAMES = frozenset("article content entry main post story".split())
#: How sure a line is to be article text.
LOOSE, LIKELY, MARKED = 0, 1, 2
#: A page keeps its text if deleting shared lines would leave less than this share of it.
LEAST_LEFT = 0.2


def left_out(tag: str, names: list[set[str]], in_main: bool) -> bool:
    """Whether an element holds no article text, by its tag and the words of each of its names.

    A name such as ``post-comments`` tells that it does not, unless another name of the
    element is an article's alone, as in ``post sidebar-right``, or the name only tells of
    a layout, as ``has-sidebar`` does.
    """
    if tag in LEFT_OUT or (tag == "header" and not in_main):
        return True
    if tag == "main" or any(n - {""} <= MAIN_NAMES for n in names):
        return False
    return any(n & LEFT_OUT_NAMES and not n & LAYOUT_NAMES for n in names)


def page_lines(page: str | None) -> list[tuple[int, str]]:
    """The lines of a page in order, each with how sure it is to be article text."""
    lines: list[tuple[int, str]] = []
    words: list[str] = []
    mains: list[list] = []  # open main elements: tag, how many of that tag are open inside, level
    hidden: list = []  # the element being left out: tag, and how many of that tag are open inside
    page, at = page or "", 0

    def flush() -> None:
        text = " ".join(html.unescape("".join(words)).split())
        if text:
            lines.append((max((m[2] for m in mains), default=LOOSE), text))
        words.clear()

    for found in MARKUP.finditer(page):
        if found["tag"] and not found["closed"]:
            continue
        if not hidden:
            words.append(page[at : found.start()])
        at, tag = found.end(), (found["tag"] or "").lower()
        if not tag:
            continue
        if tag in INLINE and not found["attributes"] and not hidden and all(m[0] != tag for m in mains):
            continue
        if tag not in INLINE and not hidden:
            flush()
        if tag in VOID:
            continue
        closes = bool(found["end"])
        if hidden and not (tag in ("article", "main") and hidden[0] in ("nav", "header") and not closes):
            hidden[1] += (tag == hidden[0]) * (-1 if closes else 1)
            if hidden[1] == 0:
                hidden = []
            continue
        hidden = []
        for main in mains:
            main[1] += (tag == main[0]) * (-1 if closes else 1)
        mains = [m for m in mains if m[1] > 0]
        if closes or tag in ("html", "body"):
            continue
        held = [set(re.split(r"[^a-z]+", n)) for name, *value in ATTRIBUTE.findall(found["attributes"]) if name for n in "".join(value).lower().split()]
        if left_out(tag, held, bool(mains)):
            hidden = [tag, 1]
        elif tag in ("article", "main") or any("main" in n for n in held):
            mains.append([tag, 1, MARKED])
        elif any(n & MAIN_NAMES for n in held):
            mains.append([tag, 1, LIKELY])
    if not hidden:
        words.append(page[at:])
    flush()
    return lines


def common_lines(left: list[str], right: list[str]) -> set[int]:
    """Positions in ``left`` of a longest common subsequence with ``right``.

    What both begin and end with is common in any case, so only what lies between is compared.
    """
    first, last = 0, 0
    most = min(len(left), len(right))
    while first < most and left[first] == right[first]:
        first += 1
    while last < most - first and left[-1 - last] == right[-1 - last]:
        last += 1
    around = {*range(first), *range(len(left) - last, len(left))}
    left, right = left[first : len(left) - last], right[first : len(right) - last]
    where = defaultdict(list)
    for j, line in enumerate(right):
        where[line].append(j)
    ends: list[int] = []  # smallest end in ``right`` of a common run of each length
    chains: list[tuple] = []
    for i, line in enumerate(left):
        for j in reversed(where.get(line, ())):
            k = bisect_left(ends, j)
            chain = (i, chains[k - 1] if k else None)
            ends[k : k + 1], chains[k : k + 1] = [j], [chain]
    shared, chain = set(), chains[-1] if chains else None
    while chain:
        shared.add(first + chain[0])
        chain = chain[1]
    return shared | around


def main_text(page: str | None, neighbour: list[str] | None = None) -> str:
    """A page's article text, with lines shared with ``neighbour`` deleted where no article is marked."""
    lines = page_lines(page)
    level = max((sure for sure, _ in lines), default=LOOSE)
    kept = [text for sure, text in lines if sure == level]
    if level < MARKED and neighbour:
        shared = common_lines(kept, neighbour)
        own = [text for i, text in enumerate(kept) if i not in shared]
        if sum(map(len, own)) >= LEAST_LEFT * sum(map(len, kept)):
            kept = own
    return " ".join(kept)


def _loose_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = [page_lines(p) for p in batch["html"].to_pylist()]
        loose = pa.array([[t for sure, t in lines if sure < MARKED] for lines in pages], pa.list_(pa.string()))
        unmarked = pa.array([bool(lines) and max(lines)[0] < MARKED for lines in pages], pa.bool_())
        yield pa.RecordBatch.from_arrays([batch["page_key"], batch["url"], loose, unmarked], ["page_key", "url", "loose", "unmarked"])


def _neighbours(pages: DataFrame) -> DataFrame:
    """``(page_key, neighbour)``: for pages without a marked article, the loose lines of the nearest page with other lines."""
    path = scratch_dir(pages.sparkSession, "page-lines")
    pages.where("url is not null").mapInArrow(_loose_lines, "page_key long, url string, loose array<string>, unmarked boolean").where("size(loose) > 0").write.parquet(path)
    parsed = pages.sparkSession.read.parquet(path)
    host = F.lower(F.regexp_extract("url", r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)", 1))
    path = F.split(F.regexp_extract("url", r"^(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//[^/?#]*)?([^?#]*)", 1), "/")
    placed = parsed.select("page_key", host.alias("host"), path.alias("path"), F.xxhash64("loose").alias("content"), "loose", "unmarked")
    contents = placed.groupBy("host", "content").agg(F.min("path").alias("path"), F.first("loose").alias("loose"), F.max("unmarked").alias("unmarked"))
    ordered = number_sorted_rows(contents, [F.col("host"), F.col("path"), F.col("content")], "place")

    def shared_start(a: Column, b: Column) -> Column:
        differs = F.array_position(F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False))), False)
        return F.when(differs == 0, F.size(a)).otherwise(differs - 1)

    mine = ordered.where("unmarked").select("content", "host", "path", F.explode(F.array(F.col("place") - 1, F.col("place") + 1)).alias("place"))
    others = ordered.select("place", F.col("host").alias("its_host"), F.col("path").alias("its_path"), "loose")
    near = mine.join(others, "place").where("host = its_host")
    best = near.groupBy("host", "content").agg(F.max(F.struct(shared_start(F.col("path"), F.col("its_path")).alias("near"), F.col("loose").alias("neighbour"))).alias("best"))
    return placed.where("unmarked").select("page_key", "host", "content").distinct().join(best, ["host", "content"]).select("page_key", "best.neighbour")


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every row of ``pages(page_id, url, html)``."""
    keyed = pages.select("page_id", "url", "html", F.xxhash64("page_id", "url", "html").alias("page_key"))
    path = scratch_dir(pages.sparkSession, "page-neighbours")
    _neighbours(keyed.select("page_key", "url", "html")).write.parquet(path)
    neighbours = pages.sparkSession.read.parquet(path)

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(*p) for p in zip(batch["html"].to_pylist(), batch["neighbour"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    id_type = pages.schema["page_id"].dataType.simpleString()
    return keyed.join(neighbours, "page_key", "left").select("page_id", "url", "html", "neighbour").mapInArrow(extracted, f"page_id {id_type}, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
