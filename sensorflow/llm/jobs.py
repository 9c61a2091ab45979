"""Named jobs over the corpus tables ``documents, benchmark, labels, embeddings``.

Each takes a session and the folder of the tables, reads whole tables and
returns one DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm import alignment, collocations, lattice, licences, lines, linear, mixing, neighbours, phrases, quality, sharding, simhash, tokens, toxicity
from sensorflow.session import scratch_path
from sensorflow.sources.tables import read_table

SHARDS = 24
TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT = 2
TOXIC = 0.7


def toxicity_model(spark: SparkSession, base_dir: str) -> toxicity.ToxicityModel:
    """Learned from the labelled documents that are not held out."""
    labels = read_table(spark, base_dir, "labels", ["doc_id", "toxic"])
    return toxicity.fit(read_table(spark, base_dir, "documents", ["doc_id", "text"]), labels.where(~linear.held_out("doc_id")))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's probability of being toxic, whether a third of the labels was kept from learning, and the verdict."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    scored = docs.select("doc_id", linear.held_out("doc_id").alias("held_out"),
                         toxicity_model(spark, base_dir).score(docs["text"]).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def document_quality(spark: SparkSession, base_dir: str, keep_above: float = 0.5) -> DataFrame:
    """Every document's expected rating, its chance of the top grade, and whether that suffices to select it."""
    labels = read_table(spark, base_dir, "labels", ["doc_id", "quality"])
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    model = quality.fit(docs, labels.where(~linear.held_out("doc_id")))
    top = model.grades[-2] if len(model.grades) > 1 else model.grades[-1]
    placed = docs.select("doc_id", linear.held_out("doc_id").alias("held_out"), model.place(docs["text"]).alias("place"))
    return (placed.select("doc_id", "held_out", model.expected(F.col("place")).alias("expected_grade"),
                          model.above(F.col("place"), top).alias("top_probability"))
            .withColumn("selected", F.col("top_probability") >= keep_above))


def token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode all documents into token files in the shared folder and report every document as read back from them."""
    return encoded(spark, read_table(spark, base_dir, "documents", ["doc_id", "text"]))


def encoded(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of ``docs`` after a round trip through new token files.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    path = scratch_path(spark, "tokens")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    tokens.write_tokens(docs, path, tokenizer, END_OF_DOCUMENT)
    return tokens.read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near copies it belongs to."""
    return simhash.near_duplicates(read_table(spark, base_dir, "documents", ["doc_id", "text"]))


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document are benchmark passages, and of which items."""
    found = phrases.contamination(read_table(spark, base_dir, "documents", ["doc_id", "text"]),
                                  read_table(spark, base_dir, "benchmark"))
    return found.drop("digest", "matches")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in 24 shards that keep their rows when one is added."""
    placed = sharding.assign_shards(read_table(spark, base_dir, "documents", ["doc_id", "text"]), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a mixture of one and a half times the corpus takes of every document, sources weighing 5, 2 and 1 in turn."""
    return mixing.taken_words(read_table(spark, base_dir, "documents", ["doc_id", "text", "source"]))


def licence_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every licence notice in the documents, with the line it stands in."""
    return licences.find_licences(read_table(spark, base_dir, "documents", ["doc_id", "text"]))


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with only those of its lines that no earlier document has, not even similarly."""
    return lines.drop_repeated_lines(read_table(spark, base_dir, "documents", ["doc_id", "text"]))


def nearest_embeddings(spark: SparkSession, base_dir: str, k: int = 10, every: int = 20) -> DataFrame:
    """The ``k`` nearest sign codes among all embeddings, for each id divisible by ``every``."""
    vectors = read_table(spark, base_dir, "embeddings", ["vec_id", "embedding"])
    codes = vectors.select(F.col("vec_id").alias("id"), neighbours.sign_code("embedding").alias("code"))
    return neighbours.top_k(codes.where(F.col("id") % every == 0), codes, k)


def phrase_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per language the 2,000 phrases of two to four words whose words go together most."""
    return collocations.collocations(read_table(spark, base_dir, "documents", ["text", "lang"]))


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding's number of near copies under the same label, and the group it belongs to."""
    return lattice.near_vectors(read_table(spark, base_dir, "embeddings", ["vec_id", "embedding", "label"]))


def token_alignment(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How two tokenizers cut every document, and how usual the links between their tokens are in the corpus."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return alignment.align_tokens(read_table(spark, base_dir, "documents", ["doc_id", "text"]),
                                  os.path.join(folder, TOKENIZER), os.path.join(folder, PIECE_MODEL))
