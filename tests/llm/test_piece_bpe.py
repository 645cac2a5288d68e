"""The SentencePiece encoder against the library, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest
from sentencepiece import SentencePieceProcessor

from hubgraph.llm import piece_bpe


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=piece_bpe.read_model())


def test_random_texts_match_the_library(library):
    bpe = piece_bpe.PieceBpe(piece_bpe.read_model())
    rnd = random.Random(5)
    letters = "abcdeinorst   ▁\n\t.,'019éüß漢字かな😀\x00‍한국Жж"
    pieces = [library.id_to_piece(rnd.randrange(259, 32000)).replace("▁", " ") for _ in range(500)]
    texts = ["", " ", "▁", "</s> <s> <0x41>", " " * 77 + "x", "a" * 3000, "漢字" * 900]
    texts += ["".join(rnd.choices(letters, k=rnd.randint(1, 30))) for _ in range(5000)]
    texts += ["".join(rnd.choices(pieces, k=rnd.randint(1, 8))) for _ in range(5000)]
    for text in texts:
        ids = library.encode(text, add_eos=True)
        assert bpe.encode(text) == ids
        assert bpe.decode(ids) == library.decode(ids)


def test_documents_are_encoded_whole_and_decoded(spark, odd_docs, no_docs, library):
    model = piece_bpe.read_model()
    texts = {(r["doc_id"], r["text"] or "") for r in odd_docs.collect()}
    encoded = piece_bpe.encode_documents(odd_docs.withColumnRenamed("source", "ids"), model)
    decoded = piece_bpe.decode_documents(encoded, model).collect()
    assert len(decoded) == odd_docs.count() and {tuple(r) for r in decoded} == texts

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = set()
    for doc_id, text in texts:
        ids = library.encode(text, add_eos=True)
        expected.add((doc_id, len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids))))
    assert {tuple(r) for r in piece_bpe.token_digests(odd_docs, model).collect()} == expected
    assert piece_bpe.token_digests(no_docs, model).count() == 0
