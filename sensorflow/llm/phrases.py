"""Benchmark passages in a corpus, found through a distributed positional index.

The index stores, per document, the positions of terms that matter to the
query. A query passage is looked up from its rarest terms: a term at position
``p`` of the document and ``i`` of the passage puts the passage's start at
``p - i``, and a start is a match when the lists of all other terms, adjusted by
their offsets, agree with it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.tables import join_side, materialized

QUERY_BYTES = 16_000_000  # passages held by a task at once; a larger query set is searched in several blocks
KEPT = b"0123456789abcdefghijklmnopqrstuvwxyz"
TERMS = bytes(c if c > 0x7F or c in KEPT else c + 32 if 65 <= c <= 90 else 32 for c in range(256))

MATCH = "array<struct<item_id: string, first: long, last: long, exact: boolean>>"


def words(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all characters beyond ASCII, ``A-Z`` lower-cased; none for null."""
    return (text or b"").translate(TERMS).split()


@dataclass
class Passages:
    """Query passages as term numbers, one after the other, ready to ship to tasks."""

    items: list[str | None]
    terms: dict[bytes, int]
    flat: np.ndarray      # term number of every word of every passage
    starts: np.ndarray    # where each passage begins in ``flat``
    window: int

    @classmethod
    def of(cls, rows: list[tuple[str | None, bytes | None]], window: int) -> Passages:
        rows = [(item, w) for item, text in rows if (w := words(text))]
        terms: dict[bytes, int] = {}
        flat = np.array([terms.setdefault(t, len(terms)) for _, w in rows for t in w], np.int32)
        return cls([item for item, _ in rows], terms, flat, np.cumsum([0, *(len(w) for _, w in rows)]), window)

    def anchors(self, frequency: np.ndarray, slop: int = 0) -> Anchors:
        """The rarest place of every window: a match must have its term there."""
        chosen = np.zeros(len(self.flat), bool)
        reach = np.full(len(self.terms), -1)
        for a, b in zip(self.starts, self.starts[1:]):
            passage = self.flat[a:b]
            width = min(self.window, len(passage))
            windows = np.lib.stride_tricks.sliding_window_view(passage, width)
            at = np.unique(np.arange(len(windows)) + frequency[windows].argmin(axis=1))
            chosen[a + at] = True
            np.maximum.at(reach, passage[at], width - 1 + slop)
        places = np.flatnonzero(chosen)
        places = places[np.argsort(self.flat[places], kind="stable")]
        return Anchors(places, np.searchsorted(self.flat[places], np.arange(len(self.terms) + 1)), reach)

    def candidates(self, anchors: Anchors, terms: np.ndarray, positions: np.ndarray, slop: int = 0) -> np.ndarray:
        """Distinct passage and start in a document, from the anchors in it alone."""
        owner = np.repeat(np.arange(len(self.items)), np.diff(self.starts))
        counts = anchors.first[terms + 1] - anchors.first[terms]
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        place = anchors.places[np.repeat(anchors.first[terms], counts) + within]
        start = np.repeat(positions, counts) - (place - self.starts[owner[place]])
        back = np.arange(slop + 1)
        return np.unique(np.column_stack([np.repeat(owner[place], slop + 1), (start[:, None] - back).ravel()]), axis=0)


@dataclass
class Anchors:
    """Places in the passages that are looked up in documents; a term that is rare in one passage is no anchor of others."""

    places: np.ndarray    # ordered by term
    first: np.ndarray     # where each term's places begin
    reach: np.ndarray     # how far from it, in words, a match may go on; -1 for terms without a place


def _numbers(text: bytes | None, terms: dict[bytes, int]) -> np.ndarray:
    found = words(text)
    return np.fromiter(map(terms.get, found, repeat(-1)), np.int32, len(found))


def term_frequency(texts: DataFrame, terms: dict[bytes, int]) -> np.ndarray:
    """Occurrences of each term in the whole corpus; ``texts`` has one binary column."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                total.update(filter(terms.__contains__, words(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array([terms[t] for t in total], pa.int32()),
                                          pa.array(list(total.values()), pa.int64())], ["term", "n"])

    frequency = np.zeros(len(terms), np.int64)
    for term, n in texts.mapInArrow(run, "term int, n long").groupBy("term").agg(F.sum("n")).collect():
        frequency[term] = n
    return frequency


def build_index(docs: DataFrame, passages: Passages, anchors: Anchors) -> DataFrame:
    """Postings per document: ``doc_id, digest, n_words, terms, positions``.

    A term of the passages is stored where an anchor stands close enough for
    both to belong to one window; no other place can take part in a match.
    ``docs`` has ``doc_id, digest, text`` (binary).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, positions = [], [], []
            for text in batch.column(2):
                found = _numbers(text.as_py(), passages.terms)
                reach = np.append(anchors.reach, -1)[found]
                at = np.flatnonzero(reach >= 0)
                near = np.zeros(len(found) + 1, np.int32)
                np.add.at(near, np.maximum(at - reach[at], 0), 1)
                np.add.at(near, np.minimum(at + reach[at] + 1, len(found)), -1)
                at = np.flatnonzero((np.cumsum(near[:-1]) > 0) & (found >= 0))
                lengths.append(len(found))
                terms.append(found[at])
                positions.append(at)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                 pa.array(positions, pa.list_(pa.int64()))], ["doc_id", "digest", "n_words", "terms", "positions"])

    return docs.mapInArrow(run, "doc_id long, digest long, n_words long, terms array<int>, positions array<long>")


def search(index: DataFrame, passages: Passages, anchors: Anchors, slop: int = 0) -> DataFrame:
    """``doc_id, digest, n_words, matches``: the longest stretches in which every window of a passage occurs.

    A match is exact if all terms agree on one start. With ``slop``, stretches
    in which the starts lie up to ``slop`` words apart are returned as well.
    """
    def matches(n_words: int, terms: np.ndarray, positions: np.ndarray) -> list[dict]:
        found = []
        if not len(terms):
            return found
        for item, start in passages.candidates(anchors, terms, positions, slop):
            passage = passages.flat[passages.starts[item]:passages.starts[item + 1]]
            agree = np.zeros(len(passage), bool)
            for shift in range(slop + 1):
                wanted = np.arange(start + shift, start + shift + len(passage))
                at = np.minimum(np.searchsorted(positions, wanted), len(positions) - 1)
                agree |= (positions[at] == wanted) & (terms[at] == passage)
                edges = np.flatnonzero(np.diff(np.concatenate([[False], agree, [False]]).astype(np.int8)))
                runs = edges.reshape(-1, 2)
                for a, b in runs[runs[:, 1] - runs[:, 0] >= min(passages.window, len(passage))]:
                    found.append({"item_id": passages.items[item], "first": int(start + a),
                                  "last": int(min(start + b - 1 + shift, n_words - 1)), "exact": shift == 0})
                if len(found) and found[-1]["exact"]:
                    break
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("item_id", pa.string()), ("first", pa.int64()), ("last", pa.int64()), ("exact", pa.bool_())]))
        for batch in batches:
            rows = [matches(n.as_py(), t.values.to_numpy(), p.values.to_numpy()) for n, t, p in zip(*batch.columns[2:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(rows, kind)], ["doc_id", "digest", "n_words", "matches"])

    return index.mapInArrow(run, f"doc_id long, digest long, n_words long, matches {MATCH}")


def find_passages(docs: DataFrame, items: DataFrame, window: int = 13, slop: int = 0, doc_id: str = "doc_id",
                  text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``doc_id, digest, n_words, matches`` for every row of ``docs``; ``digest`` is a hash of the text.

    Every ``window`` consecutive words of an item are searched for, or the whole
    item if it has fewer. Items and documents without words match nothing.
    """
    queries = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).cast("binary").alias("text"))
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // QUERY_BYTES + 1
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text).alias("digest"),
                       F.col(text).cast("binary").alias("text"))
    found = []
    for block in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block)
        passages = Passages.of([tuple(r) for r in part.collect()], window)
        anchors = passages.anchors(term_frequency(rows.select("text"), passages.terms), slop)
        index = materialized(build_index(rows, passages, anchors))
        found.append(search(index, passages, anchors, slop))
    if blocks == 1:
        return found[0]
    # One row per document and block: join the blocks' matches, keeping rows that are repeated as a whole.
    together = reduce(DataFrame.unionByName, found).groupBy("doc_id", "digest", "n_words").agg(
        F.flatten(F.collect_list("matches")).alias("matches"), (F.count("*") / blocks).cast("int").alias("rows"))
    return together.withColumn("rows", F.explode(F.array_repeat(F.lit(1), F.col("rows")))).drop("rows")


def contamination(docs: DataFrame, items: DataFrame, window: int = 13, share: float = 0.05, **columns: str) -> DataFrame:
    """``doc_id, n_words, n_hit, n_items, items_sha256, contaminated`` and ``digest, matches`` for every row of ``docs``.

    ``n_hit`` counts document words inside any exact match, ``n_items`` the items
    matched, ``items_sha256`` is the hash of their ids, sorted as strings and
    joined by commas. A document is contaminated when it has hits and they are at
    least ``share`` of its words.
    """
    found = find_passages(docs, items, window, **columns)
    covered = F.array_distinct(F.flatten(F.transform("matches", lambda m: F.sequence(m["first"], m["last"]))))
    ids = F.array_sort(F.array_distinct(F.array_compact(F.transform("matches", lambda m: m["item_id"]))))
    return (found.withColumn("n_hit", F.size(covered).cast("long")).withColumn("ids", ids)
            .select("doc_id", "n_words", "n_hit", F.size("ids").cast("long").alias("n_items"),
                    F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("items_sha256"),
                    ((F.col("n_hit") > 0) & (F.col("n_hit") >= share * F.col("n_words"))).alias("contaminated"),
                    "digest", "matches"))


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 13, share: float = 0.05,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the contaminated ones; columns unchanged."""
    hit = contamination(docs, items, window, share, doc_id=doc_id, text=text).where("contaminated")
    hit = join_side(hit.select(F.col("doc_id").alias("id"), "digest").distinct())
    same = docs[doc_id].cast("long").eqNullSafe(hit["id"]) & (F.xxhash64(docs[text]) == hit["digest"])
    return docs.join(hit, same, "left_anti")
