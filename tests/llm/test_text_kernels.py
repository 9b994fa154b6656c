"""Word runs and piece ids of odd texts, against plain Python and the SentencePiece library."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece

from tidemark.llm import jaccard_join
from tidemark.llm.piece_codec import PieceCodec

TEXTS = [
    "", None, " ", "one", "One\ttwo", "one  TWO ", "a b c d e", "A b c d E f", "a b c d e a b c d e a b c d e",
    "日本語 テキスト 😀 é\n\n\tÄ ä", "x" * 5000, "word " * 300_000, "a b", "\x00 end", None, "last one",
]


def runs(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_shingles_are_the_distinct_runs_of_five_words():
    found = list(jaccard_join._sets(pa.array(TEXTS)))
    assert [len(s) for s in found] == [len(runs(t)) for t in TEXTS]
    for a, left in zip(TEXTS, found):
        for b, right in zip(TEXTS, found):
            assert len(set(left) & set(right)) == len(runs(a) & runs(b))
    part = pa.array(TEXTS)[3:9]
    assert [s.tolist() for s in jaccard_join._sets(part)] == [s.tolist() for s in found[3:9]]
    assert list(jaccard_join._sets(pa.array([], pa.string()))) == []


def test_piece_ids_equal_the_library():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    library, codec = sentencepiece.SentencePieceProcessor(model_proto=model), PieceCodec(model)
    for texts in (TEXTS, TEXTS[::-1], []):  # the second time all stretches are known
        found = codec.encode(texts)
        assert [None if ids is None else ids.tolist() for ids in found] == [None if t is None else library.encode(t) for t in texts]
        assert [codec.decode(ids) for ids in found] == texts


def test_words_share_their_stretches_whatever_signs_adjoin_them():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    library, codec = sentencepiece.SentencePieceProcessor(model_proto=model), PieceCodec(model)
    words = [a + b for a in ("river", "mill", "autumn", "grain") for b in ("side", "stone", "time", "field", "bank")]
    texts = [f"{word}{sign}{word}" for word in words for sign in (",", ".\n", "\n", "?!", " (", "/", "  ", "². ")]
    assert [ids.tolist() for ids in codec.encode(texts)] == library.encode(texts)
    assert len(codec._number) < 4 * len(words)
