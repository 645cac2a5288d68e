"""Formatting chat turns as token ids with a loss mask, and reading them back.

A turn becomes ``<s>role[INST]text[/INST]</s>``. Role and text are encoded separately and
the reserved ids of the four control strings are spliced in, so no text can produce one.
The mask covers the text of assistant turns; it is the running sum of +1 after an
assistant's opening id and -1 at the closing one. Control strings that occur inside a
role or text get a backslash after their first character, and one more if they have
backslashes there already; reading back removes it, so every text returns unchanged.

Turns are formatted one by one, so a conversation of any length never sits in one row.
Null roles and texts count as empty. Turns with the same number are ordered by role and
text, repeated rows are separate turns, and rows with a null conversation id form one
conversation.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

VOCABULARY = "byte_bpe_50k.json"
#: The control strings, in the order of their reserved ids, which follow the vocabulary's.
OPEN_TURN, OPEN_TEXT, CLOSE_TEXT, CLOSE_TURN = CONTROLS = ("<s>", "[INST]", "[/INST]", "</s>")
#: Escaped too: the vocabulary itself reads this string as one id.
ALSO_ESCAPED = ("<|endoftext|>",)

#: Segments encoded together.
SLICE = 256

_ENDINGS = "|".join(re.escape(c[1:]) for c in (*CONTROLS, *ALSO_ESCAPED))
_CONTROL = re.compile(rf"([<\[]\\*)(?={_ENDINGS})")
_ESCAPED = re.compile(rf"([<\[]\\*)\\(?={_ENDINGS})")


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


class ChatFormat:
    """Formats turns with the vocabulary given as the JSON text of its file."""

    def __init__(self, spec: str) -> None:
        self._vocabulary = Tokenizer.from_str(spec)
        first = self._vocabulary.get_vocab_size(with_added_tokens=True)
        self._names = dict(enumerate(CONTROLS, first))
        self._ids = {name: i for i, name in self._names.items()}

    def turns(self, roles: list[str | None], texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """The ids and the loss mask of each turn."""
        segments = [escape(s or "") for pair in zip(roles, texts, strict=True) for s in pair]
        encoded = []
        for at in range(0, len(segments), SLICE):  # an encoding takes far more memory than its ids
            # The fast call leaves out the tokens' places in the text.
            encoded += [np.array(e.ids, np.int32) for e in self._vocabulary.encode_batch_fast(segments[at : at + SLICE], add_special_tokens=False)]
        at = self._ids
        formatted = []
        for role, name, text in zip(roles, encoded[::2], encoded[1::2], strict=True):
            ids = np.concatenate([[at[OPEN_TURN]], name, [at[OPEN_TEXT]], text, [at[CLOSE_TEXT], at[CLOSE_TURN]]], dtype=np.int32)
            steps = np.zeros(len(ids), np.int8)
            if role == "assistant":
                steps[len(name) + 2], steps[-2] = 1, -1
                if not len(text):
                    steps[-2] = 0  # both steps fall on the closing id
            formatted.append((ids, np.cumsum(steps, dtype=np.int8)))
        return formatted

    def text(self, ids: np.ndarray) -> str:
        """The formatted text of a run of ids, control strings included."""
        parts, start = [], 0
        for at in np.flatnonzero(ids >= min(self._names)):
            parts += [self._decode(ids[start:at]), self._names[ids[at]]]
            start = at + 1
        return "".join([*parts, self._decode(ids[start:])])

    def _decode(self, ids: np.ndarray) -> str:
        return self._vocabulary.decode(ids.tolist(), skip_special_tokens=False) if len(ids) else ""

    def read(self, ids: np.ndarray, mask: np.ndarray) -> tuple[str, str, str, int]:
        """The role and text of a formatted turn, its text under the loss mask and its formatted length."""
        begins = int(np.flatnonzero(ids == self._ids[OPEN_TEXT])[0])
        role, text = self.text(ids[1:begins]), self.text(ids[begins + 1 : -2])
        masked = mask > 0
        # Most masks cover the whole text or nothing, so that no id is decoded twice.
        whole = masked[begins + 1 : -2].all() and masked.sum() == len(ids) - begins - 3
        loss = text if whole else self.text(ids[masked])
        return unescape(role), unescape(text), unescape(loss), len(role) + len(text) + len("".join(CONTROLS))


@lru_cache(maxsize=2)
def load(spec: str) -> ChatFormat:
    """The formatter for a vocabulary, built once per Python worker."""
    return ChatFormat(spec)


def read_vocabulary(folder: str | None = None) -> str:
    """The vocabulary file's text, from ``folder`` or else the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def format_turns(conversations: DataFrame, spec: str) -> DataFrame:
    """``conv_id``, ``turn``, token ``ids`` and loss ``mask`` of every row of ``conversations``."""

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chat = load(spec)
        for batch in batches:
            turns = chat.turns(batch["role"].to_pylist(), batch["text"].to_pylist())
            columns = [pa.array([t[0] for t in turns], pa.list_(pa.int32())), pa.array([t[1] for t in turns], pa.list_(pa.int8()))]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["turn"], *columns], ["conv_id", "turn", "ids", "mask"])

    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text")
    return rows.mapInArrow(formatted, "conv_id long, turn long, ids array<int>, mask array<tinyint>")


def read_turns(formatted: DataFrame, spec: str) -> DataFrame:
    """Role, text, text under the loss mask and formatted length, read back from ids and mask."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chat = load(spec)
        for batch in batches:
            rows = [chat.read(ids.values.to_numpy(), mask.values.to_numpy()) for ids, mask in zip(batch["ids"], batch["mask"], strict=True)]
            columns = [pa.array([r[i] for r in rows], pa.string() if i < 3 else pa.int64()) for i in range(4)]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["turn"], *columns], ["conv_id", "turn", "role", "text", "loss_text", "chars"])

    return formatted.mapInArrow(read, "conv_id long, turn long, role string, text string, loss_text string, chars long")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from turns in order; only running hashes are held."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    current: object = object()
    counts, hashes, done = [0, 0, 0], [], []

    def close() -> None:
        if hashes:
            done.append((current, counts[0], hashes[0].hexdigest(), counts[1], hashes[1].hexdigest(), counts[2]))

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)

    for batch in batches:
        for row in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text", "loss_text", "chars")), strict=True):
            conv, role, text, loss, chars = row
            if not hashes or conv != current:
                close()
                current, counts, hashes = conv, [0, 0, 0], [hashlib.sha256(), hashlib.sha256()]
            hashes[0].update(f"{role}\n{text}\n".encode())
            hashes[1].update(loss.encode())
            counts = [counts[0] + 1, counts[1] + len(loss), counts[2] + chars]
        yield batch_of(done)
        done = []
    close()
    yield batch_of(done)


def conversation_digests(conversations: DataFrame, spec: str) -> DataFrame:
    """Per conversation its turns and loss text as read back from the formatted ids, hashed in order."""
    turns = read_turns(format_turns(conversations, spec), spec)
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(_digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
