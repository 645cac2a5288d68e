"""SentencePiece's byte-pair encoding by a table of prefixes, and decoding.

The library merges the neighbouring pieces whose union scores best, the leftmost of equals,
until no union is in the vocabulary. Here every prefix of a word gets the one token that
its encoding ends with: of the vocabulary's pieces that an Aho-Corasick automaton finds to end there, the
one that may stand beside the last token of the prefix before it. The ids are then read off
backwards. The result is exactly that of merging, in time linear in the text.

The model file is read by the ``sentencepiece`` library, whose rules for normalising texts
are applied as the file states them. Texts are encoded whole and closed by the end id; null
counts as empty and gives that id alone. Characters that the vocabulary lacks become the ids of
their bytes. Strings such as ``</s>`` in a text are plain text. Rows keep their ``doc_id``,
whatever it is, so null and repeated ids are fine; an empty table gives an empty one, and other columns are not read.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from hubgraph.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
#: Words up to this many characters are remembered, and this many of them, before a Python worker starts afresh.
LONGEST_REMEMBERED, REMEMBERED = 40, 400_000
#: Pairs of tokens remembered likewise.
PAIRS_REMEMBERED = 2_000_000


class PieceBpe:
    """Encoder and decoder for one vocabulary, given as the bytes of its model file."""

    def __init__(self, model: bytes) -> None:
        pieces = SentencePieceProcessor(model_proto=model)
        self._normalise, self.end = pieces.normalize, pieces.eos_id()
        every = range(pieces.get_piece_size())
        self._bytes = {int(pieces.id_to_piece(i)[1:-1], 16): i for i in every if pieces.is_byte(i)}
        self.ids = {pieces.id_to_piece(i): i for i in every if not (pieces.is_byte(i) or pieces.is_control(i) or pieces.is_unknown(i))}
        self._rank = {piece: -pieces.get_score(i) for piece, i in self.ids.items() if len(piece) > 1}
        self._texts: list[str | bytes] = [""] * len(every)
        for piece, i in self.ids.items():
            self._texts[i] = piece.replace(SPACE, " ")
        for byte, i in self._bytes.items():
            self._texts[i] = bytes([byte])
        # With each piece go the tokens it has been tried behind, and whether it may follow them.
        self._tokens = ahocorasick.Automaton()
        for piece in self.ids:
            self._tokens.add_word(piece, (len(piece), piece, {}))
        self._tokens.make_automaton()
        self._tried = 0
        # A space begins a word unless some piece holds one after another character.
        inner = re.compile(f"[^{SPACE}]{SPACE}")
        self._words = re.compile(".+" if any(map(inner.search, self.ids)) else f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+", re.DOTALL).findall
        self._halves: dict[str, tuple[str, str] | None] = {}
        self._known: dict[str, tuple[int, str, str]] = {}

    def _parts(self, token: str) -> tuple[str, str] | None:
        """The two pieces whose merge gives a token; none if merging its characters ends otherwise."""
        if token not in self._halves:
            parts, halves = list(token), None
            while len(parts) > 1:
                rank, at = min((self._rank.get(a + b, float("inf")), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == float("inf"):
                    halves = None
                    break
                halves = (parts[at], parts[at + 1])
                parts[at : at + 2] = ["".join(halves)]
            self._halves[token] = halves
        return self._halves[token]

    def _may_touch(self, left: str, right: str) -> bool:
        """Whether merging leaves a border between two tokens.

        Their merges are undone from the latest to the earliest. If the two parts at the
        border would themselves have merged earlier than that, the border can't exist.
        """
        before = float("inf")
        while self._rank.get(left + right, before) >= before:
            born = [self._rank.get(t, -1.0) for t in (left, right)]
            if max(born) < 0:
                return True
            if born[0] > born[1]:
                before, left = born[0], self._parts(left)[1]
            else:  # of equal merges the left one comes first
                before, right = born[1] + 0.5, self._parts(right)[0]
        return False

    def _may_follow(self, left: str, token: str, tried: dict[str, bool]) -> bool:
        self._tried += 1
        if self._tried > PAIRS_REMEMBERED:
            for _, _, pairs in self._tokens.values():
                pairs.clear()
            self._tried = 0
        whole = len(token) == 1 or self._parts(token) is not None
        tried[left] = fits = whole and (not left or self._may_touch(left, token))
        return fits

    def _tokens_of(self, word: str) -> list[str]:
        last = ["", *word]  # the last token of each prefix; a character that the vocabulary lacks stands alone
        known = -1
        for end, (size, token, tried) in self._tokens.iter(word):
            if end != known:
                left = last[end + 1 - size]
                fits = tried.get(left)
                if fits or (fits is None and self._may_follow(left, token, tried)):
                    last[end + 1] = token
                    known = end
        found, at = [], len(word)
        while at:
            found.append(last[at])
            at -= len(last[at])
        found.reverse()
        return found

    def _ids_of(self, word: str) -> list[int]:
        tokens = self._tokens_of(word)
        try:
            return [self.ids[t] for t in tokens]
        except KeyError:
            return [i for t in tokens for i in ([self.ids[t]] if t in self.ids else [self._bytes[b] for b in t.encode()])]

    def encode(self, text: str | None) -> list[int]:
        return [i for word in self._words(self._normalise(text or "")) for i in self._ids_of(word)] + [self.end]

    def _surface(self, ids: list[int]) -> str:
        texts = [self._texts[i] for i in ids]
        try:
            return "".join(texts)
        except TypeError:  # some are single bytes
            return b"".join(t if isinstance(t, bytes) else t.encode() for t in texts).decode(errors="replace")

    def decode(self, ids: list[int]) -> str:
        """The text of a run of ids without the space that encoding puts first."""
        return self._surface(ids).removeprefix(" ")

    def _word(self, word: str) -> tuple[int, str, str]:
        """How many ids a word has, the ids as text, and the text decoded from them."""
        known = self._known.get(word)
        if known is None:
            ids = self._ids_of(word)
            known = len(ids), " ".join(map(str, ids)), self._surface(ids)
            if len(word) <= LONGEST_REMEMBERED:
                if len(self._known) >= REMEMBERED:
                    self._known.clear()
                self._known[word] = known
        return known

    def digest(self, text: str | None) -> tuple[int, str, str]:
        """How many ids a text has, and the hashes of its joined ids and of the text decoded from them."""
        words = [self._word(w) for w in self._words(self._normalise(text or ""))]
        ids = " ".join([*(w[1] for w in words), str(self.end)])
        return sum(w[0] for w in words) + 1, _sha256(ids), _sha256("".join([w[2] for w in words]).removeprefix(" "))


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@lru_cache(maxsize=2)
def load(model: bytes) -> PieceBpe:
    """The encoder for a vocabulary, built once per Python worker."""
    return PieceBpe(model)


def read_model(folder: str | None = None) -> bytes:
    """The model file's bytes, from ``folder`` or else the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id`` and the token ``ids`` of every text."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(model)
        for batch in batches:
            ids = pa.array([bpe.encode(t) for t in batch["text"].to_pylist()], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], ids], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """``doc_id`` and the ``text`` of every row of ``ids``; null ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(model)
        for batch in batches:
            texts = pa.array([bpe.decode(ids or []) for ids in batch["ids"].to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], texts], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, text string")


def token_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Token counts of every text, and hashes of its ids and of the text decoded from them."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(model)
        for batch in batches:
            rows = [bpe.digest(t) for t in batch["text"].to_pylist()]
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.string(), pa.string()))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(digest, f"doc_id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again."""
    return token_digests(read_table(spark, tables_dir, "documents"), read_model())
