"""Token ids of a corpus in shard files that can be searched without decoding them.

A shard is one Parquet file of blocks in document order. A block holds whole
documents: their ids, where each ends, and a wavelet matrix of all their tokens.
"""

from __future__ import annotations

import re
import sys
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflow.llm.tables import join_side
from sensorflow.llm.wavelet import WaveletMatrix

BLOCK_TOKENS = 1 << 18    # a block closes with the document that reaches this size
CACHED_PIECES = 200_000
ROW_GROUP_BYTES = 16 << 20

# A single blank between two other characters always separates tokens of a byte-level
# vocabulary; the next token begins with the blank. So do the places before a mark that
# follows a letter or digit, and around a single line break between other characters.
SEPARATOR = re.compile(r"(?<=\S) (?=\S)")
INSIDE = re.compile(r"(?<=[^\W_])(?=[!-/:-@\[-^`{-~])|(?<=\S)(?=\n\S)|(?<=\S\n)(?=\S)")
LATIN_WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")

# Byte-level vocabularies write bytes that cannot be printed as the characters from 256 on.
PRINTED = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(PRINTED)))}
LETTERS = [chr(BYTE_LETTERS.get(b, b)) for b in range(256)]

BLOCKS = ("shard int, block int, n_tokens long, doc_ids array<long>, ends array<long>, "
          "zeros array<long>, planes array<binary>, ranks array<binary>")


class OtherBlanks(Exception):
    """A text has blanks that do not stand alone."""


class Pieces(dict):
    """Token ids, as little-endian 32-bit numbers, of ``before`` followed by the key.

    Frequent pieces are encoded once. When the table is full it becomes the
    older generation, from which pieces still in use move back. What follows a
    mark or line break within a piece is looked up in ``inner``, by default here;
    pieces in which ``special`` finds a token of its own stay whole.
    """

    def __init__(self, encode: Callable[[str], bytes], special: re.Pattern, before: str = "", inner: Pieces | None = None):
        super().__init__()
        self.encode, self.special, self.before = encode, special, before
        self.inner, self.older = self if inner is None else inner, {}

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHED_PIECES:
            self.older = dict(self)
            self.clear()
        ids = self.older.get(piece)
        if ids is None:
            first, *rest = [piece] if piece.isalpha() or self.special.search(piece) else INSIDE.split(piece)
            if rest:
                ids = self[first] + b"".join(map(self.inner.__getitem__, rest))
            elif piece == "\n" or piece and not piece[0].isspace() and not piece[-1].isspace():
                ids = self.encode(self.before + piece)
            else:
                raise OtherBlanks
        self[piece] = ids
        return ids


def text_encoder(definition: str) -> Callable[[str], bytes]:
    """Function from a text to its token ids, for a tokenizer given as JSON with a byte-level vocabulary."""
    # Functions reach a task by value, so only what hangs on an imported module outlives the task.
    kept = vars(sys).setdefault("_text_encoders", {})
    if definition not in kept:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        model = tokenizer.model

        def encode(text: str) -> bytes:
            if LATIN_WORD.fullmatch(text):  # the model takes a single word as it is, at half the cost
                letters = "".join(map(LETTERS.__getitem__, text.encode()))
                return array("I", [token.id for token in model.tokenize(letters)]).tobytes()
            return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

        added = [re.escape(token.content) for token in tokenizer.get_added_tokens_decoder().values()]
        special = re.compile("|".join(added) or "(?!)")
        starts = Pieces(encode, special)
        kept[definition] = encode, starts, Pieces(encode, special, " ", starts)
    encode, starts, pieces = kept[definition]

    def run(text: str) -> bytes:
        first, *rest = text.split(" ")
        try:
            return starts[first] + b"".join(map(pieces.__getitem__, rest))
        except OtherBlanks:
            first, *rest = SEPARATOR.split(text)
            last = encode(" " + rest.pop()) if rest else b""
            return encode(first) + b"".join(map(pieces.__getitem__, rest)) + last

    return run


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode whole texts and write them under ``path`` in ascending order of id, ``end_id`` after each.

    ``tokenizer`` is the path of a tokenizer's JSON file on the driver. Null texts
    are empty, null ids come first, rows that share an id stay side by side. Fails
    if ``path`` exists.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    from tokenizers import Tokenizer

    bits = max(Tokenizer.from_str(definition).get_vocab_size() - 1, end_id, 1).bit_length()
    end = np.array([end_id], "<u4").tobytes()

    def block(number: int, ids: list[int | None], texts: list[bytes]) -> pa.RecordBatch:
        tokens = np.frombuffer(b"".join(texts), "<u4")
        matrix = WaveletMatrix.build(tokens.astype(np.uint16) if bits <= 16 else tokens, bits)
        row = {"shard": TaskContext.get().partitionId(), "block": number, "n_tokens": len(tokens), "doc_ids": ids,
               "ends": np.cumsum([len(t) // 4 for t in texts]), "zeros": matrix.zeros,
               "planes": [p.tobytes() for p in matrix.planes], "ranks": [r.tobytes() for r in matrix.ranks]}
        return pa.RecordBatch.from_pylist([row], BLOCK_SCHEMA)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(definition)
        number, ids, texts, size = 0, [], [], 0
        for batch in batches:
            for doc, body in zip(*batch.columns):
                ids.append(doc.as_py())
                texts.append(encode(body.as_py() or "") + end)
                size += len(texts[-1]) // 4
                if size >= BLOCK_TOKENS:
                    yield block(number, ids, texts)
                    number, ids, texts, size = number + 1, [], [], 0
        if ids:
            yield block(number, ids, texts)

    ordered = (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    (ordered.mapInArrow(run, BLOCKS).write.option("compression", "zstd").option("parquet.block.size", ROW_GROUP_BYTES)
     .parquet(path))


BLOCK_SCHEMA = pa.schema([
    ("shard", pa.int32()), ("block", pa.int32()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("ends", pa.list_(pa.int64())), ("zeros", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary())), ("ranks", pa.list_(pa.binary()))])


def _matrix(row: dict) -> WaveletMatrix:
    return WaveletMatrix(row["n_tokens"], [np.frombuffer(p, np.uint8) for p in row["planes"]],
                         [np.frombuffer(r, np.uint32) for r in row["ranks"]], row["zeros"])


def _blocks(spark: SparkSession, path: str) -> DataFrame:
    """The stored blocks with ``start``, the number of tokens in all blocks before."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    sizes = blocks.select("shard", "block", "n_tokens")
    before = lambda w: F.coalesce(F.sum("n_tokens").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = sizes.groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens")).select(
        "shard", before(Window.orderBy("shard")).alias("shard_start"))
    starts = (sizes.withColumn("within", before(Window.partitionBy("shard").orderBy("block"))).join(shards, "shard")
              .select("shard", "block", (F.col("shard_start") + F.col("within")).alias("start")))
    return blocks.join(join_side(starts), ["shard", "block"])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of every stored document: the tokens of all documents before it, and its own.

    ``ids`` are little-endian unsigned 32-bit numbers in one binary value.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                tokens = _matrix(row).decode().astype("<u4").tobytes()
                begins = [0, *row["ends"][:-1]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array([row["start"] + b for b in begins], pa.int64()),
                     pa.array([tokens[4 * a:4 * b] for a, b in zip(begins, row["ends"])], pa.binary())], ["doc_id", "start", "ids"])

    return _blocks(spark, path).mapInArrow(run, "doc_id long, start long, ids binary")


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """``position`` of every occurrence of ``token`` among all stored tokens, from the bit planes alone."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                yield pa.RecordBatch.from_arrays([pa.array([row["start"] + p for p in _matrix(row).locate(token)], pa.int64())], ["position"])

    return _blocks(spark, path).mapInArrow(run, "position long")
