"""Which tokens of two tokenizers stand for each other, over a whole corpus.

Both tokenizers cut the same bytes. Where both end a token, the two tokens are
linked. For every pair of linked token ids the corpus has an inverted list of the
documents that hold it: bitmaps of blocks of documents, one for each binary digit
of how often the pair occurs in a document. Counting their bits gives corpus-wide
counts, and the same bitmaps bring each pair's count back to its documents.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.tables import join_side, materialized, stored
from sensorflow.llm.tokens import BYTE_LETTERS, PRINTED

# How byte-level vocabularies cut text before merging bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SINGLE_BLANK = re.compile(r"(?<=\S) (?=\S)")   # both tokenizers always begin a new token here
BLOCK_DOCS = 1 << 15
BLOCK_LINKS = 1 << 21
KNOWN_PIECES = 300_000
TOGETHER = 1000           # new pieces encoded in one call

ROWS = ("block long, at int, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, "
        "a int, b int, docs long, links long, bitmap array<int>")
NAMES = [column.split()[0] for column in ROWS.split(", ")]
TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(),
         pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int32())]


class OtherBlanks(Exception):
    """A text has blanks that do not stand alone."""


class Numbers(dict):
    """Numbers of pieces in the order they came; what stands between two blanks must not begin or end with another."""

    def __missing__(self, piece: str) -> int:
        if not piece or piece[0].isspace() or piece[-1].isspace():
            raise OtherBlanks
        self[piece] = number = len(self)
        return number


class Aligner:
    """Aligned tokens of pieces of text between single blanks; each piece is encoded once.

    ``definition`` is the JSON of a byte-level tokenizer whose merges are ordered by id,
    ``model`` a piece model that writes blanks as U+2581 and unknown characters as bytes.
    """

    def __init__(self, definition: str, model: bytes):
        import sentencepiece
        import tiktoken

        letters = {**{chr(b): b for b in PRINTED}, **{chr(c): b for b, c in BYTE_LETTERS.items()}}
        parts = json.loads(definition)
        special = {token["content"] for token in parts["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in parts["model"]["vocab"].items() if token not in special}
        self.bytes_encoder = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.pieces_encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.a_bytes = {i: token for token, i in ranks.items()}
        names = map(self.pieces_encoder.id_to_piece, range(self.pieces_encoder.get_piece_size()))
        self.b_bytes = [bytes([int(name[3:5], 16)]) if self.pieces_encoder.is_byte(i) else name.replace("▁", " ").encode()
                        for i, name in enumerate(names)]
        self.forget()

    def forget(self) -> None:
        self.numbers = Numbers()
        self.groups: list[str | None] = []         # None where the tokens don't spell the piece
        self.sizes = np.empty((0, 3), np.int64)    # tokens of either kind, links
        self.starts = np.zeros(1, np.int64)
        self.pairs = np.empty(0, np.int64)         # linked ids as one number

    def place(self, text: str) -> list[int]:
        """The numbers of the text's pieces; new ones are only noted."""
        try:
            return [*map(self.numbers.__getitem__, text.split(" "))]
        except OtherBlanks:  # pieces with blanks at an end only stand at an end of the text; they get keys of their own
            pieces = SINGLE_BLANK.split(text)
            return [self.numbers.setdefault(p if p == p.strip() else (p,), len(self.numbers)) for p in pieces]

    def learn(self) -> None:
        """Encode the pieces noted since the last call."""
        new = list(self.numbers)[len(self.groups):]
        found, plain = [], []
        for piece in new:
            if isinstance(piece, str):
                plain.append(piece)
                if len(plain) == TOGETHER:
                    found.append(self._align(plain))
                    plain = []
            else:  # blanks at the ends would run into those of the next piece
                found += [self._align(plain), self._align([*piece])]
                plain = []
        found.append(self._align(plain))
        self.groups += [g for groups, _, _ in found for g in groups]
        self.sizes = np.concatenate([self.sizes, *(sizes for _, sizes, _ in found)])
        self.pairs = np.concatenate([self.pairs, *(pairs for _, _, pairs in found)])
        self.starts = np.concatenate([[0], np.cumsum(self.sizes[:, 2])])

    def _align(self, pieces: list[str]) -> tuple[list[str | None], np.ndarray, np.ndarray]:
        if not pieces:
            return [], np.empty((0, 3), np.int64), np.empty(0, np.int64)
        text = " ".join(pieces)
        a, b = self.bytes_encoder.encode_ordinary(" " + text), self.pieces_encoder.encode(text)
        a_parts, b_parts = [self.a_bytes[i] for i in a], [self.b_bytes[i] for i in b]
        if not b"".join(a_parts) == b"".join(b_parts) == (" " + text).encode():
            if len(pieces) == 1:
                return [None], np.zeros((1, 3), np.int64), np.empty(0, np.int64)
            half = len(pieces) // 2
            halves = [self._align(pieces[:half]), self._align(pieces[half:])]
            return halves[0][0] + halves[1][0], np.concatenate([halves[0][1], halves[1][1]]), np.concatenate([halves[0][2], halves[1][2]])

        a, b = np.array(a), np.array(b)
        a_ends, b_ends = np.cumsum([len(p) for p in a_parts]), np.cumsum([len(p) for p in b_parts])
        piece_ends = np.cumsum([len(p.encode()) + 1 for p in pieces])
        a_last, b_last = np.isin(a_ends, b_ends), np.isin(b_ends, a_ends)
        ends = a_ends[a_last]
        pairs = a[a_last] << 20 | b[b_last]
        count_to = lambda at: np.diff(np.searchsorted(at, piece_ends, side="right"), prepend=0)

        # Ids in the order in which they are written, each followed by what separates it from the next.
        ids = np.concatenate([a, b])
        group = np.concatenate([np.searchsorted(ends, a_ends), np.searchsorted(ends, b_ends)])
        mark = np.concatenate([np.where(a_last, "|", ","), np.where(b_last, ";", ",")])
        mark[len(a):][np.isin(b_ends, piece_ends)] = "\n"
        order = np.argsort(2 * group + (np.arange(len(ids)) >= len(a)), kind="stable")
        written = "".join([f"{i}{m}" for i, m in zip(ids[order].tolist(), mark[order].tolist())])
        return written.split("\n")[:-1], np.column_stack([count_to(a_ends), count_to(b_ends), count_to(ends)]), pairs


def bitmaps(pair: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs with the start of their bitmap, the words of all bitmaps, and each pair's documents and links.

    A word holds 16 documents: its position, the binary digit of the number of
    occurrences it is about, and a bit for every document; words without bits are left out.
    """
    found, times = np.unique(pair.astype(np.uint64) << np.uint64(16) | doc.astype(np.uint64), return_counts=True)
    keys, bits = [], []
    for digit in range(int(times.max(initial=0)).bit_length()):
        has = found[times >> digit & 1 == 1]
        keys.append(has >> np.uint64(4) << np.uint64(5) | np.uint64(digit))   # pair, position among the documents, digit
        bits.append(np.uint32(1) << (has & np.uint64(15)).astype(np.uint32))
    keys, bits = (np.concatenate([*keys, np.empty(0, np.uint64)]), np.concatenate([*bits, np.empty(0, np.uint32)]))
    order = np.argsort(keys, kind="stable")
    keys, bits = keys[order], bits[order]
    firsts = lambda x: np.flatnonzero(np.concatenate([[True], x[1:] != x[:-1]])) if len(x) else np.empty(0, np.int64)
    at = firsts(keys)
    keys, bits = keys[at], np.bitwise_or.reduceat(bits, at) if len(at) else bits
    words = (keys & np.uint64((1 << 17) - 1)).astype(np.uint32) << np.uint32(16) | bits
    starts = firsts(keys >> np.uint64(17))
    if not len(starts):
        return np.empty(0, np.int64), starts, words, starts, starts
    links = np.add.reduceat(np.bitwise_count(bits).astype(np.int64) << (keys & np.uint64(31)).astype(np.int64), starts)
    places = firsts(keys >> np.uint64(5))
    merged = np.zeros(len(keys), np.int64)
    merged[places] = np.bitwise_count(np.bitwise_or.reduceat(bits, places))   # a document counts once, whatever its digits
    return (keys[starts] >> np.uint64(17)).astype(np.int64), starts, words, np.add.reduceat(merged, starts), links


def _columns(n: int, **known: object) -> pa.RecordBatch:
    arrays = [pa.array(known[name], kind) if name in known else pa.nulls(n, kind) for name, kind in zip(NAMES, TYPES)]
    return pa.RecordBatch.from_arrays(arrays, NAMES)


def _write_block(aligner: Aligner, block: int, ids: list[int | None], texts: list[list[int]]) -> Iterator[pa.RecordBatch]:
    """The rows of some documents, given by the numbers of their pieces, then those of their pairs."""
    aligner.learn()
    groups, lengths = aligner.groups, np.array([len(t) for t in texts])
    piece, doc = np.fromiter((p for t in texts for p in t), np.int64, lengths.sum()), np.repeat(np.arange(len(texts)), lengths)
    wrong = np.array([g is None for g in groups], bool)[piece]
    bad = np.bincount(doc[wrong], minlength=len(texts)) > 0
    piece, doc = piece[~bad[doc]], doc[~bad[doc]]
    sizes = np.zeros((len(texts), 3), np.int64)
    np.add.at(sizes, doc, aligner.sizes[piece])
    written = ["" if bad[i] or not t else sha256(";".join([groups[p] for p in t]).encode()).hexdigest() for i, t in enumerate(texts)]
    n = len(texts)
    yield _columns(n, block=np.full(n, block), at=np.arange(n), doc_id=ids, n_a=sizes[:, 0], n_b=sizes[:, 1], n_groups=sizes[:, 2], groups_sha256=written)

    many = aligner.sizes[piece, 2]
    links = np.arange(many.sum()) + np.repeat(aligner.starts[piece] - np.cumsum(many) + many, many)
    pairs, starts, words, docs, total = bitmaps(aligner.pairs[links], np.repeat(doc, many))
    ends = np.append(starts, len(words))
    for first in range(0, len(pairs), 50_000):
        part = slice(first, first + 50_000)
        offsets = ends[first:first + len(pairs[part]) + 1].astype(np.int32)
        lists = pa.ListArray.from_arrays(offsets - offsets[0], pa.array(words[offsets[0]:offsets[-1]].view(np.int32)))
        yield _columns(len(pairs[part]), block=np.full(len(pairs[part]), block), a=pairs[part] >> 20, b=pairs[part] & (1 << 20) - 1,
                       docs=docs[part], links=total[part], bitmap=lists)


def inverted_pairs(docs: DataFrame, bytes_tokenizer: str, piece_model: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document (``block, at, doc_id, n_a, n_b, n_groups, groups_sha256``) and one per block and pair of ids.

    The latter hold ``block, a, b, docs, links, bitmap``: in how many documents of the
    block the ids are linked, how often, and the bitmap that says where. The
    tokenizers are files on the driver. The result is written to the shared folder.
    """
    with open(bytes_tokenizer, encoding="utf-8") as file:
        definition = file.read()
    with open(piece_model, "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(definition, model)
        block, ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for doc, body in zip(*batch.columns):
                content = body.as_py()
                ids.append(doc.as_py())
                texts.append(aligner.place(content) if content else [])
                size += len(texts[-1])
                if size >= BLOCK_LINKS // 2 or len(texts) == BLOCK_DOCS:
                    yield from _write_block(aligner, block, ids, texts)
                    block, ids, texts, size = block + 1, [], [], 0
                    if len(aligner.numbers) > KNOWN_PIECES:
                        aligner.forget()
        if texts:
            yield from _write_block(aligner, block, ids, texts)

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    return stored(rows.mapInArrow(run, ROWS), "token-pairs")


def pair_counts(inverted: DataFrame) -> DataFrame:
    """``a, b, docs, links, best``: in how many documents two token ids are linked, how often, and whether no other ``a`` has ``b`` more often."""
    counts = materialized(inverted.where("a IS NOT NULL").groupBy("a", "b").agg(F.sum("docs").alias("docs"), F.sum("links").alias("links")))
    highest = counts.groupBy("b").agg(F.max("links").alias("highest"))
    return counts.join(join_side(highest), "b").select("a", "b", "docs", "links", (F.col("links") == F.col("highest")).alias("best"))


def _return_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``block, at, n_best, count_sum`` from rows ``block, bitmap, links, best``: every pair's count, added up by document."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        blocks, row_block = np.unique(batch.column(0).to_numpy(), return_inverse=True)
        lengths = batch.column(1).value_lengths().to_numpy()
        words = batch.column(1).flatten().to_numpy().view(np.uint32).astype(np.int64)
        count = np.repeat(batch.column(2).to_numpy(), lengths)
        best = np.repeat(batch.column(3).to_numpy(zero_copy_only=False), lengths)
        times, first = 1 << (words >> 16 & 31), np.repeat(row_block, lengths) * BLOCK_DOCS + (words >> 21) * 16
        total = np.zeros((len(blocks) * BLOCK_DOCS, 2), np.int64)
        for bit in range(16):
            has = np.flatnonzero(words >> bit & 1)
            np.add.at(total[:, 0], first[has] + bit, (times * best)[has])
            np.add.at(total[:, 1], first[has] + bit, (times * count)[has])
        for i, block in enumerate(blocks.tolist()):
            sums[block] = sums.get(block, 0) + total[i * BLOCK_DOCS:(i + 1) * BLOCK_DOCS]
    for block, total in sums.items():
        at = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.repeat(block, len(at)), pa.array(at.astype(np.int32)), pa.array(total[at, 0]), pa.array(total[at, 1])],
                                         ["block", "at", "n_best", "count_sum"])


def align_tokens(docs: DataFrame, bytes_tokenizer: str, piece_model: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256`` for every row of ``docs``.

    A blank and the text are cut by a byte-level tokenizer (A), and the text by a
    piece model that adds the blank itself (B). Places where both end a token divide
    the tokens into groups and link the two tokens that end there. ``count_sum`` adds
    up how often the ids of each link are linked in all documents; ``n_best`` counts
    the links whose B id has no more frequent partner. ``groups_sha256`` is the hash
    of the groups written as ``a1,a2|b1;a3|b2,b3``.

    Texts that are null or empty, or that one of the tokenizers does not give back
    byte for byte, have no tokens: zeros and an empty string. No rows give no rows.
    """
    inverted = inverted_pairs(docs, bytes_tokenizer, piece_model, doc_id, text)
    scores = pair_counts(inverted).select("a", "b", F.col("links").alias("count"), "best")
    returned = (inverted.where("a IS NOT NULL").select("block", "a", "b", "bitmap").join(scores, ["a", "b"])
                .select("block", "bitmap", "count", "best").repartition("block")
                .mapInArrow(_return_scores, "block long, at int, n_best long, count_sum long")
                .groupBy("block", "at").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    rows = inverted.where("at IS NOT NULL").select("block", "at", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256")
    known = lambda column: F.coalesce(column, F.lit(0)).cast("long").alias(column)
    return (rows.join(returned, ["block", "at"], "left")
            .select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), known("n_best"), known("count_sum"), "groups_sha256"))
