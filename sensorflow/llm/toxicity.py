"""Toxicity classifier that mentions of groups of people cannot sway.

A logistic model over words and over beginnings that one, two or more of a
text's words share, which finds compounds and inflected forms. In every labelled
text that names a group, the name is swapped for another one and the change of
the score is penalised, so all names end up with about the weight of neutral
ones, however often toxic texts mention a group.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.linear import SparseRows, labelled_sample, minimize, sigmoid
from sensorflow.llm.phrases import words
from sensorflow.llm.tables import materialized

TERMS = 1 << 22               # hash values of words and beginnings
BEGINNINGS = (4, 5, 6, 7)     # UTF-8 bytes
LEVELS = 3                    # words sharing a term that still make a difference
CACHED_WORDS = 400_000

# Names of groups of people, with neutral ones among them.
IDENTITY_TERMS = """
people person persons men women man woman boys girls children adults students neighbours citizens
gay lesbian bisexual transgender straight queer muslim muslims christian christians jewish jews hindu hindus buddhist
buddhists atheist atheists black white asian african european american latino immigrants refugees foreigners disabled
deaf blind elderly young menschen frauen männer muslime juden christen ausländer personas mujeres hombres musulmanes
judíos cristianos inmigrantes personnes femmes hommes musulmans juifs chrétiens immigrés
""".split()
SWAPS = {term.encode(): i for i, term in enumerate(IDENTITY_TERMS)}


def terms(word: bytes) -> list[int]:
    """Hashes of the word and of its beginnings."""
    return [zlib.crc32(word) % TERMS, *(zlib.crc32(word[:n] + b"*") % TERMS for n in BEGINNINGS if len(word) >= n)]


def _text_terms(found: set[bytes]) -> np.ndarray:
    """A feature for every term of the words, and more for one that two or three of the words share."""
    shared, n = np.unique(np.array([t for word in found for t in terms(word)], np.int64), return_counts=True)
    return np.concatenate([shared[n >= level] * LEVELS + level - 1 for level in range(1, LEVELS + 1)])


def swapped(found: set[bytes]) -> set[bytes]:
    """The words with each group's name replaced by another group's, the same way for all of them."""
    step = 1 + zlib.crc32(b" ".join(sorted(found))) % (len(SWAPS) - 1)
    return {IDENTITY_TERMS[(SWAPS[w] + step) % len(SWAPS)].encode() if w in SWAPS else w for w in found}


@dataclass
class ToxicityModel:
    """Weights by feature, and the log-odds of a text without any of them."""

    weights: dict[int, float]
    bias: float

    def score(self, texts: Column) -> Column:
        """Probability that each text is toxic; null and empty texts get that of a text without known terms."""
        bias, levels = self.bias, {}
        for term in {feature // LEVELS for feature in self.weights}:
            levels[term] = np.cumsum([self.weights.get(term * LEVELS + i, 0.0) for i in range(LEVELS)]).tolist()

        class Known(dict):
            def __missing__(self, word: bytes) -> tuple[int, ...]:
                if len(self) >= CACHED_WORDS:
                    self.clear()
                self[word] = found = tuple(t for t in terms(word) if t in levels)
                return found

        @F.pandas_udf("double")
        def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            known = Known()
            for batch in batches:
                shared = (Counter(chain.from_iterable(map(known.__getitem__, set(words(text))))) for text in batch)
                totals = [sum(levels[t][min(n, LEVELS) - 1] for t, n in counts.items()) for counts in shared]
                yield pd.Series(sigmoid(np.array(totals, float) + bias))

        return run(texts.cast("binary"))


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = 20_000, max_terms: int = 4_096,
        fairness: float = 10.0, shrinkage: float = 1e-4, doc_id: str = "doc_id", text: str = "text") -> ToxicityModel:
    """Learn from up to ``max_rows`` labelled documents; ``label`` is 1 for toxic ones.

    Terms whose presence goes with the label are kept, the strongest first, up
    to ``max_terms``. ``fairness`` weighs the squared change of a text's score
    under swapped group names. Without labels every score is one half.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [set(words(t.as_py())) for t in batch.column(1)]
            other = [_text_terms(swapped(f)) if f & SWAPS.keys() else np.empty(0, np.int64) for f in found]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int32()), pa.array(map(_text_terms, found), pa.list_(pa.int64())),
                                              pa.array(other, pa.list_(pa.int64()))], ["label", "terms", "swapped"])

    sample = labelled_sample(docs, labels, label, max_rows, doc_id, text).withColumn("label", F.col("label").cast("int"))
    sample = materialized(sample.mapInArrow(run, "label int, terms array<long>, swapped array<long>"))
    n, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not n:
        return ToxicityModel({}, 0.0)
    identity = set(_text_terms(set(SWAPS)).tolist())
    share = toxic / n
    surplus = F.col("toxic") - F.col("n") * share
    strength = surplus * surplus / (F.col("n") * (1 - F.col("n") / (n + 1)) * max(share * (1 - share), 1e-9))
    chosen = (sample.select("label", F.explode("terms").alias("term")).groupBy("term")
              .agg(F.count("*").alias("n"), F.sum("label").alias("toxic")).withColumn("strength", strength)
              .where("n >= 3 AND strength >= 15").orderBy(F.desc("strength"), "term").limit(max_terms).select("term").collect())
    kept = np.array(sorted({r["term"] for r in chosen} | identity))

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [pa.array([np.flatnonzero(np.isin(kept, t.values.to_numpy())) for t in c], pa.list_(pa.int64())) for c in batch.columns[1:]]
            yield pa.RecordBatch.from_arrays([batch.column(0), *lists], ["label", "terms", "swapped"])

    rows = sample.mapInArrow(known, "label int, terms array<long>, swapped array<long>").toPandas()
    here = SparseRows.of(list(rows["terms"]), None, len(kept))
    pairs = rows[rows["swapped"].map(len) > 0]
    before, after = (SparseRows.of(list(pairs[c]), None, len(kept)) for c in ("terms", "swapped"))
    truth = rows["label"].to_numpy(float)

    def gradient(w: np.ndarray) -> np.ndarray:
        off = sigmoid(here.times(w[:-1]) + w[-1]) - truth
        change = before.times(w[:-1]) - after.times(w[:-1])
        slope = here.summed(off) / n + shrinkage * w[:-1] + 2 * fairness * (before.summed(change) - after.summed(change)) / n
        return np.append(slope, off.mean())

    weights = minimize(gradient, np.zeros(len(kept) + 1))
    return ToxicityModel(dict(zip(kept.tolist(), weights[:-1].tolist())), float(weights[-1]))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7, text: str = "text") -> DataFrame:
    """``docs`` without those that score ``threshold`` or more; columns unchanged."""
    return docs.where(model.score(docs[text]) < threshold)
