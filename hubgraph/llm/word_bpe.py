"""Byte-pair encoding by longest matches and backtracking, and decoding by an offset table.

Replaying all merges of a word costs more the longer it is. Here an Aho-Corasick
automaton finds the tokens that occur in the word, and the encoder takes the longest one
that may stand beside the token before it. When nothing fits it goes back one token and
takes a shorter one; no position is entered twice. Whether two tokens may be neighbours
follows from their merge history and is remembered for each pair. The result is exactly
that of merging pairs in rank order.

The vocabulary file is that of a lower-casing word tokenizer with word ends, in the JSON
format of the ``tokenizers`` library, whose rules for lower-casing and splitting texts
into words are applied as the file states them. Texts are encoded whole; null counts as empty and
gives no ids. Control strings of the vocabulary found in a text become their own ids.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from hubgraph.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
WORD_END = "</w>"
#: Stands for the word end while matching; no byte is written as a line feed.
END = "\n"
#: Python splits at these control characters too, the tokenizer's white space lacks them.
NOT_SPACE = re.compile("[\x1c-\x1f]")
#: Letters that Unicode's normal form leaves alone; words of these and of printable ASCII need only the splitting rule.
LATIN = "".join(map(chr, [*range(0xC0, 0xD7), *range(0xD8, 0xF7), *range(0xF8, 0x100)]))
PLAIN = re.compile(f"[!-~{LATIN}]+")
#: Words remembered in a Python worker before it starts afresh.
REMEMBERED = 300_000
#: The same for ids alone and for pairs of tokens, and the documents encoded to ids at once. All bound a worker's memory.
REMEMBERED_IDS, DOCUMENTS_AT_ONCE = 100_000, 256


class WordBpe:
    """Encoder and decoder for one vocabulary, given as the JSON text of its file."""

    def __init__(self, spec: str) -> None:
        tables = json.loads(spec)
        rules = Tokenizer.from_str(spec)
        self._normalise, self._pieces = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        # The file's splitting rule with its classes of letters, digits and spaces written out for plain words.
        split = tables["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        for name, members in ((r"[\p{L}]", f"[a-z{LATIN}]"), (r"[\p{N}]", "[0-9]"), (r"\s\p{L}\p{N}", f"\\sa-z{LATIN}0-9")):
            split = split.replace(name, members)
        self._plain_pieces = re.compile(split).findall
        self._byte_letters = str.maketrans({c: self._pieces(c)[0][0] for c in LATIN})
        model = tables["model"]
        self.ids = {t.replace(WORD_END, END): i for t, i in model["vocab"].items()}
        merges = [tuple(p.replace(WORD_END, END) for p in (m.split(" ") if isinstance(m, str) else m)) for m in model["merges"]]
        self._rank = {pair: i for i, pair in enumerate(merges)}
        self._parts = {a + b: (a, b) for a, b in reversed(merges)}
        self._fits = _Remembered(lambda pair: self._may_touch(*pair), REMEMBERED_IDS)
        self._tokens = ahocorasick.Automaton()
        for token in self.ids:
            # Some entries are never produced, as an earlier merge always takes one of their letters.
            if token not in self._parts or self._may_touch(*self._parts[token], before=self._rank[self._parts[token]]):
                self._tokens.add_word(token, token)
        self._tokens.make_automaton()
        self.control = {t["content"]: t["id"] for t in tables["added_tokens"]}
        self._control = re.compile("(" + "|".join(map(re.escape, self.control)) + ")") if self.control else None
        names = {i: t for t, i in model["vocab"].items()} | {i: t for t, i in self.control.items()}
        ordered = [names.get(i, "") for i in range(max(names) + 1)]
        self._text, self._offsets = "".join(ordered), [0]
        for name in ordered:
            self._offsets.append(self._offsets[-1] + len(name))
        self._shorter = {t: next((t[:n] for n in range(len(t) - 1, 0, -1) if t[:n] in self._tokens), "") for t in self._tokens}
        # Words differ in case and punctuation more often than their pieces do, so both are remembered.
        self._piece = _Remembered(self._encode_piece).__getitem__
        self._word = _Remembered(self._encode_word).__getitem__
        self._piece_ids = _Remembered(self._ids_of_piece, REMEMBERED_IDS).__getitem__
        self._word_ids = _Remembered(self._ids_of_run, REMEMBERED_IDS).__getitem__

    def _may_touch(self, left: str, right: str, before: float = float("inf")) -> bool:
        """Whether merging in rank order leaves a border between two tokens.

        Their merges are undone from the latest to the earliest. If the two parts at the
        border would themselves have merged earlier than that, the border can't exist.
        """
        while True:
            if self._rank.get((left, right), before) < before:
                return False
            born = [self._rank[self._parts[t]] if t in self._parts else -1 for t in (left, right)]
            if max(born) < 0:
                return True
            if born[0] > born[1]:
                before, left = born[0], self._parts[left][1]
            else:  # of equal merges the left one comes first
                before, right = born[1] + 1, self._parts[right][0]

    def _adjacent(self, left: str, right: str) -> bool:
        """``_may_touch``, remembered for each pair."""
        return self._fits[left, right]

    def _split(self, word: str) -> list[str]:
        """The tokens of a word written in byte letters and closed by ``END``."""
        longest = [token for _, token in self._tokens.iter_long(word)]
        if "".join(longest) == word and all(map(self._adjacent, longest, longest[1:])):
            return longest
        found: list[str] = []
        at, entered = 0, {0}
        token = longest[0] if longest else ""
        while at < len(word):
            while token and (at + len(token) in entered or (found and not self._adjacent(found[-1], token))):
                token = self._shorter[token]
            if token:
                found.append(token)
                at += len(token)
                entered.add(at)
                token = next(self._tokens.iter_long(word, at), (0, ""))[1] if at < len(word) else ""
            elif found:
                at -= len(found[-1])
                token = self._shorter[found.pop()]
            else:
                raise ValueError(f"no tokens for {word!r}")
        return found

    def _pieces_of(self, run: str) -> list[str]:
        """The pieces a text without control strings is encoded in, written in byte letters."""
        if PLAIN.fullmatch(run):
            pieces = self._plain_pieces(run.lower())
            return pieces if run.isascii() else [p.translate(self._byte_letters) for p in pieces]
        return [piece for piece, _ in self._pieces(self._normalise(run))]

    def _ids_of_piece(self, piece: str) -> tuple[int, ...]:
        return tuple([self.ids[t] for t in self._split(piece + END)])

    def _ids_of_run(self, run: str) -> tuple[int, ...]:
        return tuple([i for piece in self._pieces_of(run) for i in self._piece_ids(piece)])

    def _encode_piece(self, piece: str) -> tuple[str, str]:
        """A piece's ids as text, and the text decoded from them."""
        ids = self._ids_of_piece(piece)
        return " ".join(map(str, ids)), self.decode(ids)

    def _encode_word(self, word: str) -> tuple[str, str]:
        """A word's ids as text, and the text decoded from them."""
        pieces = [self._piece(p) for p in self._pieces_of(word)]
        return " ".join([p[0] for p in pieces]), " ".join([p[1] for p in pieces])

    def _runs(self, text: str) -> Iterator[tuple[str, bool]]:
        for i, run in enumerate(self._control.split(text) if self._control else [text]):
            yield run, i % 2 == 1

    def encode(self, text: str | None) -> list[int]:
        ids: list[int] = []
        for run, control in self._runs(text or ""):
            if control:
                ids.append(self.control[run])
            elif NOT_SPACE.search(run):
                ids += self._ids_of_run(run)
            else:
                for word in run.split():
                    ids += self._word_ids(word)
        return ids

    def decode(self, ids) -> str:
        """The tokens' names, joined by a space."""
        text, offsets = self._text, self._offsets
        return " ".join(text[offsets[i] : offsets[i + 1]] for i in ids)

    def digest(self, text: str | None) -> tuple[int, str, str]:
        """How many ids a text has, and the hashes of its joined ids and of the text decoded from them."""
        ids: list[str] = []
        decoded: list[str] = []
        for run, control in self._runs(text or ""):
            if control:
                ids.append(str(self.control[run]))
                decoded.append(self.decode([self.control[run]]))
            elif NOT_SPACE.search(run):
                run_ids = self._ids_of_run(run)
                ids += map(str, run_ids)
                decoded += [self.decode(run_ids)] if run_ids else []
            elif words := run.split():
                word_ids, word_texts = zip(*map(self._word, words))
                ids += word_ids
                decoded += word_texts
        joined = " ".join(ids)
        return (joined.count(" ") + 1 if joined else 0, _sha256(joined), _sha256(" ".join(decoded)))


class _Remembered(dict):
    """Results by word; emptied when it has grown too large, so that memory stays bounded."""

    def __init__(self, make, most: int = REMEMBERED) -> None:
        self._make, self._most = make, most

    def __missing__(self, word: str):
        if len(self) >= self._most:
            self.clear()
        self[word] = made = self._make(word)
        return made


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@lru_cache(maxsize=2)
def load(spec: str) -> WordBpe:
    """The encoder for a vocabulary, built once per Python worker."""
    return WordBpe(spec)


def read_vocabulary(folder: str | None = None) -> str:
    """The vocabulary file's text, from ``folder`` or else the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, spec: str) -> DataFrame:
    """``doc_id`` and the token ``ids`` of every text."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(spec)
        for batch in batches:
            for at in range(0, len(batch), DOCUMENTS_AT_ONCE):
                part = batch.slice(at, DOCUMENTS_AT_ONCE)
                ids = pa.array([bpe.encode(t) for t in part["text"].to_pylist()], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([part["doc_id"], ids], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def token_digests(docs: DataFrame, spec: str) -> DataFrame:
    """Token counts of every text, and hashes of its ids and of the text decoded from them."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(spec)
        for batch in batches:
            rows = [bpe.digest(t) for t in batch["text"].to_pylist()]
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.string(), pa.string()))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(digest, f"doc_id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again."""
    return token_digests(read_table(spark, tables_dir, "documents"), read_vocabulary())
