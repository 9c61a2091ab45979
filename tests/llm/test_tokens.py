"""Token files: exact round trips against the tokenizer itself, on texts made up for the test."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from sensorflow.llm import tokens
from sensorflow.llm.wavelet import BLOCK, WaveletMatrix


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def texts():
    rng = random.Random(4)
    alphabet = ["a", "the", "Word", "don't", "it's", "é", "漢字", "😀", "12", "3.5", "!!", ",", "<|endoftext|>", "'ll",
                " ", "  ", "\n", "\t", "\r\n", " ", "　", "\x1c", "\x85", " '", " "]
    return [None, "", " ", "  x", "x  ", "a b", " a  b "] + ["".join(rng.choices(alphabet, k=rng.randint(1, 60))) for _ in range(400)]


def test_pieces_equal_the_whole_text(path, monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_PIECES", 20)
    with open(path, encoding="utf-8") as file:
        encode = tokens.text_encoder(file.read())
    whole = Tokenizer.from_file(path)
    for text in filter(None, texts()):
        assert np.frombuffer(encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_files_hold_every_token_in_order(spark, path, scratch, monkeypatch):
    monkeypatch.setattr(tokens, "BLOCK_TOKENS", 700)
    rows = [(i * 7 % 1000, t, "x", 1) for i, t in enumerate(texts())] + [(3, "long text " * 3000, "x", 1), (7, "again", "x", 1), (None, "no id", "x", 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, shard string, start int")
    tokens.write_tokens(frame, f"{scratch}/t", path, end_id=2)
    got = sorted(tokens.read_tokens(spark, f"{scratch}/t").collect(), key=lambda r: r["start"])
    whole = Tokenizer.from_file(path)
    want = {}
    for i, t, *_ in rows:
        want.setdefault(i, []).append([*whole.encode(t or "", add_special_tokens=False).ids, 2])
    assert [r["doc_id"] for r in got] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    start, every = 0, []
    for r in got:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert r["start"] == start and ids in want[r["doc_id"]]
        start += len(ids)
        every += ids
    for token in (2, every[50], 40_000):
        found = tokens.find_token(spark, f"{scratch}/t", token).collect()
        assert sorted(r["position"] for r in found) == [i for i, t in enumerate(every) if t == token]

    tokens.write_tokens(frame.limit(0), f"{scratch}/none", path, end_id=2)
    assert tokens.read_tokens(spark, f"{scratch}/none").count() == 0


@pytest.mark.parametrize("n", [0, 1, 7, 8, BLOCK - 1, BLOCK, BLOCK + 1, 5000])
def test_wavelet_matrix_answers_like_a_list(n):
    rng = np.random.default_rng(n)
    numbers = rng.integers(0, 40, n).astype(np.uint32)
    m = WaveletMatrix.build(numbers, 6)
    assert m.decode().tolist() == numbers.tolist()
    assert [m.access(i) for i in range(0, n, 13)] == numbers[::13].tolist()
    for x in (0, 5, 39, 63, 64, 1000):
        assert m.count(x) == (numbers == x).sum() and m.count(x, n // 2) == (numbers[:n // 2] == x).sum()
        assert m.locate(x) == np.flatnonzero(numbers == x).tolist()
