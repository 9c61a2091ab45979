"""Aligned tokens of two tokenizers against whole texts, token by token."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from sensorflow.llm import alignment
from sensorflow.llm.tokens import BYTE_LETTERS, PRINTED

SCHEMA = "doc_id long, text string, block string, at string"
FOLDER = os.environ.get("TOKENIZER_DIR", "")
FILES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.isfile(FILES[0]), reason="TOKENIZER_DIR has no tokenizers")


def plain(texts):
    """Encode whole texts and compare the ends of their tokens."""
    first, second = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    letters = {**{chr(b): b for b in PRINTED}, **{chr(c): b for b, c in BYTE_LETTERS.items()}}
    spell_a = lambda i: bytes(letters[c] for c in first.id_to_token(i))
    spell_b = lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    docs = []
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        whole = (" " + text).encode() if text else b""
        if b"".join(map(spell_a, a)) != whole or b"".join(map(spell_b, b)) != whole:
            a = b = []
        ends_a, ends_b = np.cumsum([len(spell_a(i)) for i in a]), np.cumsum([len(spell_b(i)) for i in b])
        groups, links, i, j = [], [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            m, n = np.searchsorted(ends_a, end) + 1, np.searchsorted(ends_b, end) + 1
            groups.append((a[i:m], b[j:n]))
            links.append((a[m - 1], b[n - 1]))
            i, j = m, n
        docs.append((len(a), len(b), groups, links))
    counts = Counter(link for *_, links in docs for link in links)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    for n_a, n_b, groups, links in docs:
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        yield (n_a, n_b, len(groups), len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links),
               hashlib.sha256(written.encode()).hexdigest() if groups else "")


# Made-up texts with what cuts words in unusual places.
TEXTS = ["", None, " ", "  ", "word", " leading", "trailing ", "trailing  ", "foo\n", "\nbar", "foo\n \nbar", "a\n b", "a \nb", "a \n b", "tab\there",
         "two  blanks and   three", "don't you've I'M", "x<|endoftext|>y </s> <s> <0x41>", "a ▁ mark", "ein ▁x Wort", "日本語 と 中文", "🙂 🙂🙂 é é",
         "no break   wide", "\u0085 next \x1c line", "zero \x00 byte", "end.\r\n", "1234 12 3.14", "a" * 3000, "ab " * 5000, "((())) ;; !!"]


def test_equals_whole_texts(spark, sf0001, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_LINKS", 20_000)
    monkeypatch.setattr(alignment, "KNOWN_PIECES", 2_000)
    real = [r[0] for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect()]
    texts = TEXTS + real + TEXTS[:12]
    docs = spark.createDataFrame([(i, text, "x", "y") for i, text in enumerate(texts)], SCHEMA).repartition(3)
    got = sorted(map(tuple, alignment.align_tokens(docs, *FILES).collect()))
    assert got == [(i, *row) for i, row in enumerate(plain(t or "" for t in texts))]


def test_bitmaps_count_documents_and_links():
    random = np.random.default_rng(6)
    pair, doc = random.integers(0, 40, 5000) ** 3, random.integers(0, 90, 5000) ** 2
    pair, doc = np.append(pair, [7] * 70_000), np.append(doc, [32_767] * 70_000)
    pairs, _, _, docs, links = alignment.bitmaps(pair, doc)
    count, seen = Counter(pair.tolist()), Counter(p for p, _ in set(zip(pair.tolist(), doc.tolist())))
    assert pairs.tolist() == sorted(count)
    assert links.tolist() == [count[p] for p in sorted(count)] and docs.tolist() == [seen[p] for p in sorted(count)]


def test_no_rows_and_repeated_ids(spark):
    assert alignment.align_tokens(spark.createDataFrame([], SCHEMA), *FILES).collect() == []
    rows = [(3, "same words", None, None)] * 3 + [(None, "same", None, None), (4, None, None, None)]
    got = alignment.align_tokens(spark.createDataFrame(rows, SCHEMA), *FILES).collect()
    assert sorted(r.n_links for r in got) == [0, 1, 2, 2, 2] and {r.count_sum for r in got if r.doc_id == 3} == {7}
