"""Phrases whose words go together, mined from whole texts.

Every run of up to ``LONGEST`` words has a fingerprint, computed for all places
at once from prefix sums of a polynomial. A first pass counts the fingerprints of
words and word pairs, the next one those of three words whose pairs are frequent,
and the last one all that may still be frequent, with one occurrence of each. Only what is frequent is then
read from the texts at that occurrence; fingerprints that turn out to stand for
several phrases are counted again by text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.llm.tables import join_side, materialized

LONGEST = 4
SCORE = "2000000 * CAST(a AS DECIMAL(20, 0)) div (CAST(l AS DECIMAL(20, 0)) + r)"   # whole numbers of any size
CHUNK_BYTES = 2 << 20          # text hashed at once
FILTER_BITS = 27               # the filter of frequent fingerprints takes 16 MB whatever the corpus
BASE = 0x9E3779B97F4A7C15      # odd, so it has an inverse among 64-bit numbers
END_OF_PIECE, END_OF_TEXT = b"\n", b"\x0b"
SPLIT = bytes(10 if c in b".,;:!?\n\x0b\x0c\r" else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))
FOUND = "lang string, size int, print long, low long, high long, digest long, at int, f long"


class WordRuns:
    """The words of some texts, one after the other, and fingerprints of every run of them."""

    def __init__(self, texts: list[bytes]):
        joined = b" \x0b ".join(t.translate(SPLIT).replace(b"\n", b" \n ") for t in texts)
        encoded = pc.split_pattern(pa.array([joined], pa.large_binary()), " ").values.dictionary_encode()
        self.vocabulary = encoded.dictionary.to_pylist()
        words = encoded.indices.to_numpy()
        if b"" in self.vocabulary:
            words = words[words != self.vocabulary.index(b"")]
        self.words = words
        ends = np.array([w == END_OF_TEXT for w in self.vocabulary], bool)[words]
        self.text = np.cumsum(ends)                                # which text a word belongs to
        self.starts = np.concatenate([[0], np.flatnonzero(ends) + 1])
        self.breaks = np.array([w in (END_OF_PIECE, END_OF_TEXT) for w in self.vocabulary], bool)[words]
        digests = b"".join(map(xxhash.xxh3_128_digest, self.vocabulary))
        self.hashes = np.frombuffer(digests, np.uint64).reshape(-1, 2)
        down = np.full(len(words) + 1, pow(BASE, -1, 1 << 64), np.uint64)
        down[0] = 1
        self.down = np.multiply.accumulate(down)
        up = np.full(len(words) + 1, BASE, np.uint64)
        up[0] = 1
        self.up = np.multiply.accumulate(up)
        self.sums: dict[int, np.ndarray] = {}

    def places(self, size: int) -> np.ndarray:
        """Where runs of ``size`` words begin that lie within one piece."""
        before = np.concatenate([[0], np.cumsum(self.breaks)])
        return np.flatnonzero(before[size:] == before[:-size]) if len(self.words) >= size else np.empty(0, np.int64)

    def prints(self, places: np.ndarray, size: int, which: int = 0) -> np.ndarray:
        """One of two independent fingerprints of the runs at ``places``, a polynomial of the words' hashes."""
        if which not in self.sums:
            terms = self.hashes[:, which][self.words] * self.down[:-1]
            self.sums[which] = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
        total = self.sums[which]
        return (total[places + size] - total[places]) * self.up[places] + np.uint64(size)

    def phrase(self, place: int, size: int) -> bytes:
        return b" ".join(self.vocabulary[w] for w in self.words[place:place + size])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], list[int], WordRuns]]:
    """Languages, digests and words of the rows ``lang, digest, text``, some texts at a time."""
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch.column(2)).to_numpy(zero_copy_only=False))
        cuts = np.flatnonzero(np.diff(sizes // CHUNK_BYTES)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            if end > start:
                part = batch.slice(start, end - start)
                yield part.column(0).to_pylist(), part.column(1).to_pylist(), WordRuns(part.column(2).to_pylist())


def _keys(langs: list[str], runs: WordRuns, places: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """Fingerprints that also tell languages apart."""
    salts = {lang: xxhash.xxh64_intdigest(lang.encode(), 42) for lang in set(langs)}  # what Spark's xxhash64 gives
    return prints ^ np.array([salts[lang] for lang in langs], np.uint64)[runs.text[places]]


def _inside(keys: np.ndarray, bits: np.ndarray) -> np.ndarray:
    at = keys >> np.uint64(64 - FILTER_BITS)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _filter(keys: DataFrame) -> np.ndarray:
    """Bits that are set for every ``key``, and for few others as long as the keys are far fewer than the bits."""
    width = FILTER_BITS - 16

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(1 << FILTER_BITS >> 3, np.uint8)
        for batch in batches:
            at = batch.column(0).to_numpy().view(np.uint64) >> np.uint64(64 - FILTER_BITS)
            np.bitwise_or.at(bits, at >> np.uint64(3), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))
        parts = bits.reshape(1 << width, -1)
        used = np.flatnonzero(parts.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([parts[i].tobytes() for i in used], pa.binary())], ["part", "bits"])

    bits = np.zeros((1 << width, 1 << 13), np.uint8)
    by_part = keys.repartition(F.shiftrightunsigned("key", 64 - width))   # each part comes from one task
    for part, values in by_part.mapInArrow(run, "part long, bits binary").toLocalIterator():
        bits[part] |= np.frombuffer(values, np.uint8)
    return bits.ravel()


def count_phrases(docs: DataFrame, least: int, print_bits: int = 64) -> DataFrame:
    """``lang, phrase, size, f``: every run of up to ``LONGEST`` words that occurs ``least`` times in its language.

    The row of size 0 counts all words of the language. ``docs`` has ``lang,
    digest, text`` (binary, not null). Fewer ``print_bits`` make fingerprints collide.
    """
    mask = np.uint64((1 << print_bits) - 1)

    def candidates(langs: list[str], runs: WordRuns, bits: np.ndarray | None, known: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Size, places and fingerprints of the runs that may be frequent, with ``bits`` about those of up to ``known`` words."""
        shorter = np.ones(len(runs.words) + 2, bool)
        for size in range(1, max(known, 1) + 2):
            places = runs.places(size)
            places = places[shorter[places] & shorter[places + 1]] if size > 1 else places
            prints = runs.prints(places, size) & mask
            if size <= known:
                near = _inside(_keys(langs, runs, places, prints), bits)
                places, prints = places[near], prints[near]
                shorter = np.zeros(len(runs.words) + 2, bool)
                shorter[places] = True
            yield size, places, prints

    def frequent(known: int, bits: Broadcast | None) -> np.ndarray:
        """Bits about the runs one word longer than ``known``; words and pairs are counted together."""
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for langs, _, runs in _chunks(batches):
                for size, places, prints in candidates(langs, runs, bits and bits.value, known):
                    if size > known:
                        keys, n = np.unique(_keys(langs, runs, places, prints), return_counts=True)
                        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n.astype(np.int32))], ["key", "n"])

        counts = docs.mapInArrow(count, "key long, n int").groupBy("key").agg(F.sum("n").alias("n"))
        return _filter(counts.where(F.col("n") >= least).select("key"))

    context = docs.sparkSession.sparkContext
    bits = context.broadcast(frequent(0, None))
    for known in range(2, LONGEST - 1):
        bits = context.broadcast(bits.value | frequent(known, bits))

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, digests, runs in _chunks(batches):
            names, owner = np.unique(langs, return_inverse=True)
            digests = np.array(digests, np.int64)
            total = np.bincount(owner[runs.text[~runs.breaks]], minlength=len(names))
            zeros = np.zeros(len(names), np.int64)
            yield _rows(names, 0, zeros, zeros, zeros, zeros, zeros, total)
            for size, places, prints in candidates(langs, runs, bits.value, LONGEST - 1):
                lang, check = owner[runs.text[places]], runs.prints(places, size, 1).view(np.int64)
                order = np.lexsort([prints, lang])
                lang, prints, check, places = lang[order], prints[order], check[order], places[order]
                first = np.flatnonzero(np.concatenate([[True], (lang[1:] != lang[:-1]) | (prints[1:] != prints[:-1])])) if len(lang) else order
                if len(first):
                    text = runs.text[places[first]]
                    yield _rows(names[lang[first]], size, prints[first].view(np.int64), np.minimum.reduceat(check, first),
                                np.maximum.reduceat(check, first), digests[text], places[first] - runs.starts[text],
                                np.diff(np.append(first, len(lang))))

    found = materialized(docs.mapInArrow(locate, FOUND).groupBy("lang", "size", "print").agg(
        F.sum("f").alias("f"), F.min("low").alias("low"), F.max("high").alias("high"), F.min(F.struct("digest", "at")).alias("place"))
        .where((F.col("f") >= least) | (F.col("size") == 0)))
    shared = found.where("low != high").select("lang", "size", "print")
    phrases = _read_phrases(docs, found.where("size > 0 AND low = high"))
    totals = found.where("size = 0").select("lang", F.lit("").alias("phrase"), "size", "f")
    if shared.isEmpty():
        return phrases.unionByName(totals)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, _, runs in _chunks(batches):
            for size, places, prints in candidates(langs, runs, bits.value, LONGEST - 1):
                keys = _keys(langs, runs, places, prints)
                near = _inside(keys, shared_bits.value)
                places = places[near]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([langs[t] for t in runs.text[places]], pa.string()), pa.array(np.full(len(places), size, np.int32)),
                     pa.array(prints[near].view(np.int64)), pa.array([runs.phrase(p, size) for p in places], pa.binary())],
                    ["lang", "size", "print", "phrase"])

    shared_bits = context.broadcast(_filter(shared.select(F.col("print").bitwiseXOR(F.xxhash64("lang")).alias("key"))))
    again = (docs.mapInArrow(spell, "lang string, size int, print long, phrase binary")
             .join(shared, ["lang", "size", "print"], "left_semi").groupBy("lang", "phrase", "size").agg(F.count("*").alias("f"))
             .where(F.col("f") >= least).withColumn("phrase", F.col("phrase").cast("string")))
    return phrases.unionByName(totals).unionByName(again)


def _rows(lang: np.ndarray, size: int, *numbers: np.ndarray) -> pa.RecordBatch:
    print_, low, high, digest, at, f = numbers
    return pa.RecordBatch.from_arrays(
        [pa.array(lang.tolist(), pa.string()), pa.array(np.full(len(lang), size, np.int32)), pa.array(print_), pa.array(low), pa.array(high),
         pa.array(digest), pa.array(at.astype(np.int32)), pa.array(f)], FOUND_NAMES)


FOUND_NAMES = [column.split()[0] for column in FOUND.split(", ")]


def _read_phrases(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``lang, phrase, size, f`` of the fingerprints ``found``, read at the remembered places and checked."""
    wanted = materialized(found.groupBy("place.digest").agg(
        F.collect_list(F.struct("lang", "size", "print", "low", "f", "place.at")).alias("runs")))
    texts = (docs.join(join_side(wanted.select("digest")), "digest", "left_semi")
             .groupBy("digest").agg(F.first("text").alias("text")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, asked in zip(*batch.columns):
                runs, rows = WordRuns([text.as_py()]), []
                for r in asked.as_py():
                    if int(runs.prints(np.array([r["at"]]), r["size"], 1).view(np.int64)[0]) != r["low"]:
                        raise ValueError("two texts share a digest")
                    rows.append((r["lang"], runs.phrase(r["at"], r["size"]).decode(), r["size"], r["f"]))
                lang, phrase, size, f = zip(*rows)
                yield pa.RecordBatch.from_arrays([pa.array(lang), pa.array(phrase), pa.array(size, pa.int32()), pa.array(f, pa.int64())],
                                                 ["lang", "phrase", "size", "f"])

    return texts.join(wanted, "digest").select("text", "runs").mapInArrow(run, "lang string, phrase string, size int, f long")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, covered: float = 0.8, text: str = "text",
                 lang: str = "lang", print_bits: int = 64) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of two to four words in every language.

    Texts are lower-cased (``A-Z``) and cut into pieces at ``. , ; : ! ?`` and line
    ends, and those into words at blanks and tabs. A phrase occurs ``a`` times within
    pieces, overlapping ones included, at least ``least`` times. Cut in two, its
    parts occur ``l`` and ``r`` times, and ``score`` is a million times the share
    ``2a / (l + r)`` at the cut where that is lowest, rounded down. ``n`` counts the
    language's words. Phrases inside a longer one that occurs at least ``covered``
    times as often, in whole percent, are left out. Equal scores rank by ``a``, then by phrase.

    A null language counts as ``und``, null texts are empty, and no rows give no rows.
    """
    rows = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.xxhash64(text).alias("digest"),
                       F.col(text).cast("binary").alias("text")).where("text IS NOT NULL")
    counts = materialized(count_phrases(rows, least, print_bits))
    phrases = counts.where("size >= 2")
    words = F.split("phrase", " ")
    part = lambda start, length: F.array_join(F.slice(words, start, length), " ")
    exact = lambda column: F.col(column).cast("decimal(20,0)")

    cut = phrases.select("lang", "phrase", "size", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cut = cut.select("*", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    known = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("f").alias(count))
    scored = (cut.join(known("left", "l"), ["lang", "left"]).join(known("right", "r"), ["lang", "right"])
              .withColumn("score", F.expr(SCORE)))
    best = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda length: F.transform(
        F.sequence(F.lit(1), F.col("size") - length + 1), lambda start: part(start, length))))
    longer = (phrases.where("size > 2").select("lang", "f", F.explode(inner).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("f").alias("longer")))
    own = (best.join(longer, ["lang", "phrase"], "left")
           .where(F.col("longer").isNull() | (exact("longer") * 100 < exact("a") * round(100 * covered))))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    totals = counts.where("size = 0").select("lang", F.col("f").alias("n"))
    return (own.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
