"""Near-duplicate documents by SimHash distance, found with the general pigeonhole principle.

Two fingerprints that differ in at most ``t`` bits must, for any split of the
bits into parts with thresholds adding up to ``t - parts + 1``, differ by no
more than its threshold in at least one part. Parts gather bits that are
correlated in this corpus, so that the other parts stay selective, and the
thresholds are the cheapest ones by dynamic programming over the number of
candidates each part would yield. A threshold of -1 leaves a part unused.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.components import connected_components
from sensorflow.llm.tables import join_side, materialized

BITS = 64
HASH_SEED = 42
HASH_BLOCK = 65_536   # shingle hashes whose bits are counted at once
BUCKET_LIMIT = 48     # larger buckets are searched by flipped bits instead of by pairs


def fingerprint(text: bytes | None, words: int = 3) -> int:
    """SimHash of the text's word shingles as an unsigned 64-bit number; 0 without words.

    Words are runs of anything but ASCII white space, ``A-Z`` lower-cased. A bit
    is set when it is set in more than half of the shingles' XXH64 hashes;
    repeated shingles count each time, a shorter text is one shingle.
    """
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    shingles = (map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if len(tokens) >= words
                else [b" ".join(tokens)])
    n = max(1, len(tokens) - words + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.dtype("<u8"), n)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, n, HASH_BLOCK):
        ones += _bits(hashes[start:start + HASH_BLOCK]).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def _bits(codes: np.ndarray) -> np.ndarray:
    """One row of 0/1 per code, lowest bit first."""
    return np.unpackbits(codes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 3) -> DataFrame:
    """``doc_id, digest, fp`` for every row: a hash of the whole text and its fingerprint as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.fromiter((fingerprint(t.as_py(), words) for t in batch.column(2)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(codes.view(np.int64))],
                                             ["doc_id", "digest", "fp"])

    narrow = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text).alias("digest"),
                         F.col(text).cast("binary").alias("text"))
    return narrow.mapInArrow(run, "doc_id long, digest long, fp long")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 3,
                    max_bits: int = 2, parts: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id, kept`` for every row of ``docs``.

    ``fingerprint`` is 16 lower-case hex digits. Documents whose fingerprints
    differ in at most ``max_bits`` bits are linked; ``component_id`` is the
    smallest id reachable over links, and ``kept`` marks the rows to keep if one
    document of each group is to stay. Texts without words (null, empty, blank)
    have fingerprint zero and link like any other. A null id ranks after all
    others, so a component is null only if all its ids are. No rows give no rows.
    """
    return (_grouped(docs, doc_id, text, words, max_bits, parts)
            .select("doc_id", F.lower(F.lpad(F.hex("fp"), BITS // 4, "0")).alias("fingerprint"),
                    F.col("first.doc_id").alias("component_id"),
                    (F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("digest") == F.col("first.digest"))).alias("kept")))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 3,
                         max_bits: int = 2, parts: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id; columns unchanged.

    A row repeated as a whole stays once.
    """
    rows = _grouped(docs, doc_id, text, words, max_bits, parts).groupBy("doc_id", "digest").agg(
        F.first("first").alias("first"), F.count("*").alias("copies"))
    known = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("digest") == F.col("first.digest"))
    rows = join_side(rows.withColumn("kept", known).where("NOT kept OR copies > 1").select("doc_id", "digest", "kept"))
    digest = F.xxhash64(docs[text])
    same = docs[doc_id].cast("long").eqNullSafe(rows["doc_id"]) & (digest == rows["digest"])
    once = docs.join(rows, same, "left_anti")
    repeated = rows.where("kept")
    if repeated.isEmpty():
        return once
    return once.unionByName(docs.join(repeated, same, "left_semi").withColumn("_digest", digest)
                            .dropDuplicates([doc_id, "_digest"]).drop("_digest"))


def _grouped(docs: DataFrame, doc_id: str, text: str, words: int, max_bits: int, parts: int) -> DataFrame:
    """The fingerprints with ``first``: id and text digest of the group's first document."""
    prints = materialized(fingerprints(docs, doc_id, text, words))
    ranked = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "digest")
    codes = materialized(prints.groupBy("fp").agg(F.min(ranked).alias("first")))
    groups = connected_components(similar_codes(codes.select("fp"), max_bits, parts))
    codes = (codes.join(groups, codes["fp"] == groups["node"], "left")
             .select("fp", "first", F.coalesce("component", "fp").alias("component")))
    firsts = codes.groupBy("component").agg(F.min("first").alias("first"))
    return prints.join(codes.drop("first").join(firsts, "component"), "fp")


def similar_codes(codes: DataFrame, max_bits: int = 2, parts: int = 3) -> DataFrame:
    """Links ``a, b`` between distinct codes ``fp`` that connect every two codes within ``max_bits``.

    Every link lies within the distance, and codes within it are joined by a
    path of links. Values of a part that few codes share are searched by pairs
    inside one array; codes in crowded ones go through :func:`flipped_bit_links`.
    """
    masks = correlated_parts(bit_correlation(codes), parts)
    own = F.array(*[F.col("fp").bitwiseAND(F.lit(_signed(m))) for m in masks])
    sizes = codes.select(F.posexplode(own).alias("part", "key")).groupBy("part", "key").count()
    work = F.sum(F.col("count") + F.least(F.col("count") * (F.col("count") - 1.0) / 2, F.col("count") * (BITS + 1.0)))
    work = {r["part"]: r["work"] for r in sizes.groupBy("part").agg(work.alias("work")).collect()}
    thresholds = allocate_thresholds([[work.get(i, 0.0) * len(_flips(m, t)) for t in range(max_bits + 1)]
                                      for i, m in enumerate(masks)], max_bits)
    probes = reduce(DataFrame.unionByName, [_probes(codes, i, m, t) for i, (m, t) in enumerate(zip(masks, thresholds))
                                            if t >= 0])
    sizes = materialized(probes.groupBy("part", "key").agg(F.count("*").alias("count"), F.max("home").alias("home"))
                         .where("home AND count > 1").drop("home"))

    def partners(x: Column) -> Column:
        near = lambda y: ((y["fp"] < x["fp"]) & (x["home"] | y["home"])
                          & (F.bit_count(x["fp"].bitwiseXOR(y["fp"])) <= max_bits))
        return F.transform(F.filter("codes", near), lambda y: F.struct(x["fp"].alias("a"), y["fp"].alias("b")))

    small = (probes.join(sizes.where(F.col("count") <= BUCKET_LIMIT), ["part", "key"]).groupBy("part", "key")
             .agg(F.collect_list(F.struct("fp", "home")).alias("codes")))
    verified = small.select(F.inline(F.flatten(F.transform("codes", partners))))
    crowded = (probes.join(sizes.where(F.col("count") > BUCKET_LIMIT), ["part", "key"], "left_semi")
               .select("fp").distinct())
    return verified.unionByName(flipped_bit_links(crowded, max_bits))


def flipped_bit_links(codes: DataFrame, max_bits: int) -> DataFrame:
    """Links between codes within ``max_bits``, found without comparing pairs.

    Codes that come within ``max_bits // 2`` flipped bits of the same value are
    within ``max_bits`` of each other, so all of them link to the smallest one;
    an odd last bit is flipped on one side only and the distance verified.
    """
    half = max_bits // 2
    met = _flipped(codes, half)
    if max_bits % 2 == 0:
        smallest = met.groupBy("key").agg(F.min("fp").alias("b"), F.max("fp").alias("top")).where("b != top")
        return met.join(smallest.drop("top"), "key").where("fp != b").select(F.col("fp").alias("a"), "b").distinct()
    return (_flipped(codes, half + 1).withColumnRenamed("fp", "a").join(met.withColumnRenamed("fp", "b"), "key")
            .where("a > b").select("a", "b").distinct())


def _flipped(codes: DataFrame, radius: int) -> DataFrame:
    values = F.array(*[F.col("fp").bitwiseXOR(F.lit(_signed(f))) for f in _flips((1 << BITS) - 1, radius)])
    return codes.select("fp", F.explode(values).alias("key"))


def _probes(codes: DataFrame, part: int, mask: int, threshold: int) -> DataFrame:
    """A code's own value of the part (``home``) and the values within ``threshold`` flipped bits."""
    flips = _flips(mask, threshold)
    own = F.col("fp").bitwiseAND(F.lit(_signed(mask)))
    keys = F.array(*[F.struct(own.bitwiseXOR(F.lit(_signed(f))).alias("key"), F.lit(f == 0).alias("home")) for f in flips])
    return codes.select("fp", F.lit(part).alias("part"), F.inline(keys))


def _flips(mask: int, radius: int) -> list[int]:
    bits = [1 << i for i in range(BITS) if mask >> i & 1]
    return [sum(c) for r in range(radius + 1) for c in combinations(bits, r)]


def _signed(code: int) -> int:
    return code - (1 << BITS) if code >> (BITS - 1) else code


def bit_correlation(codes: DataFrame) -> np.ndarray:
    """Absolute correlation of every two bits over all codes (64 x 64)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS + 1, BITS + 1))
        for batch in batches:
            bits = _bits(batch.column(0).to_numpy(zero_copy_only=False).astype("<i8")).astype(np.float32)
            bits = np.hstack([bits, np.ones((len(bits), 1), np.float32)])
            total += bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "n"])

    sums = codes.select("fp").mapInArrow(run, "at long, n double").groupBy("at").agg(F.sum("n").alias("n")).collect()
    together = np.zeros((BITS + 1) ** 2)
    for at, n in sums:
        together[at] = n
    together = together.reshape(BITS + 1, BITS + 1) / max(1.0, together[-1])
    mean = together[-1, :BITS]
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
    return np.abs(together[:BITS, :BITS] - np.outer(mean, mean)) / np.outer(spread, spread)


def correlated_parts(correlation: np.ndarray, parts: int) -> list[int]:
    """Bit masks of ``parts`` parts of about equal width, each gathering bits that go together."""
    free, masks = set(range(BITS)), []
    for left in range(parts, 0, -1):
        part = [max(sorted(free), key=lambda i: correlation[i, sorted(free)].sum())]
        free -= set(part)
        for _ in range((len(free) + 1) // left - 1):
            best = max(sorted(free), key=lambda i: correlation[i, part].sum())
            part.append(best)
            free.remove(best)
        masks.append(sum(1 << i for i in part))
    return masks


def allocate_thresholds(candidates: list[list[float]], max_bits: int) -> list[int]:
    """Per part a threshold of -1 to ``max_bits`` with the fewest candidates in all.

    ``candidates[i][t]`` estimates the work of part ``i`` at threshold ``t``. The
    thresholds plus one add up to ``max_bits + 1``, which is just enough to miss
    no pair.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for costs in candidates:
        step: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for t in range(-1, max_bits - spent + 1):
                option = (cost + (costs[t] if t >= 0 else 0.0), [*chosen, t])
                if spent + t + 1 not in step or option < step[spent + t + 1]:
                    step[spent + t + 1] = option
        best = step
    return best[max_bits + 1][1]
