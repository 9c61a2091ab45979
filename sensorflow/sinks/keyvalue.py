"""Upserts into a key-value hash (one hash, one field per sensor).

Writes are reduced to one value per field before they leave Spark, then each
partition opens one client, writes its fields in chunks, and closes it. The
hash's expiry is renewed once after the writes of a run (or micro-batch), on
the driver. Clients are created from a factory so the store address and hash
name are arguments, and a client never has to be serialized.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_TTL_SECONDS = 600
WRITE_CHUNK = 500


class HashClient:
    """The two hash operations the upsert needs."""

    def hset(self, hash_name: str, mapping: dict[str, str]) -> None:
        raise NotImplementedError

    def expire(self, hash_name: str, seconds: int) -> None:
        raise NotImplementedError

    def close(self) -> None:
        pass


class RedisHashClient(HashClient):
    """A Redis-protocol store; needs the ``redis`` package on every executor."""

    def __init__(self, host: str, port: int = 6379, db: int = 0, password: str | None = None):
        try:
            import redis
        except ImportError as exc:
            raise RuntimeError("the redis package is required for RedisHashClient") from exc
        self._conn = redis.Redis(host=host, port=port, db=db, password=password)

    def hset(self, hash_name: str, mapping: dict[str, str]) -> None:
        self._conn.hset(hash_name, mapping=mapping)

    def expire(self, hash_name: str, seconds: int) -> None:
        self._conn.expire(hash_name, seconds)

    def close(self) -> None:
        self._conn.close()


class FolderHashClient(HashClient):
    """A hash kept as append-only JSON-lines files in a shared folder.

    Each ``hset`` writes one file tagged with a writer generation; the current
    value of a field is the one from the highest generation. Rewriting a
    generation with the same values leaves the same contents, so a replayed
    micro-batch is harmless. Useful where no store service exists, and in tests.
    """

    def __init__(self, root: str, generation: int = 0):
        self.root = root
        self.generation = generation

    def _dir(self, hash_name: str) -> str:
        path = os.path.join(self.root, hash_name)
        os.makedirs(path, exist_ok=True)
        return path

    def hset(self, hash_name: str, mapping: dict[str, str]) -> None:
        name = f"g{self.generation:012d}-{uuid.uuid4().hex}.jsonl"
        with open(os.path.join(self._dir(hash_name), name), "w", encoding="utf-8") as fh:
            for field, value in mapping.items():
                fh.write(json.dumps({"field": field, "value": value, "generation": self.generation},
                                    ensure_ascii=False) + "\n")

    def expire(self, hash_name: str, seconds: int) -> None:
        with open(os.path.join(self._dir(hash_name), "_expiry.json"), "w", encoding="utf-8") as fh:
            json.dump({"ttl_seconds": seconds}, fh)


def read_folder_hash(spark: SparkSession, root: str, hash_name: str) -> DataFrame:
    """Current contents of a :class:`FolderHashClient` hash as ``field, value``."""
    raw = (spark.read.schema("field string, value string, generation long")
           .json(os.path.join(root, hash_name, "g*.jsonl")))
    latest = F.max(F.struct("generation", "value"))
    return raw.groupBy("field").agg(latest.alias("_l")).select("field", F.col("_l.value").alias("value"))


def _write_rows(rows: Iterable, make_client: Callable[[], HashClient], hash_name: str) -> None:
    client = make_client()
    try:
        chunk: dict[str, str] = {}
        for row in rows:
            chunk[row["field"]] = row["value"]
            if len(chunk) >= WRITE_CHUNK:
                client.hset(hash_name, chunk)
                chunk = {}
        if chunk:
            client.hset(hash_name, chunk)
    finally:
        client.close()


def upsert_fields(updates: DataFrame, make_client: Callable[[], HashClient], hash_name: str,
                  ttl_seconds: int | None = DEFAULT_TTL_SECONDS) -> None:
    """Write ``field, value`` rows (one per field) and then renew the hash's expiry."""
    updates.select("field", "value").foreachPartition(
        lambda rows: _write_rows(rows, make_client, hash_name))
    if ttl_seconds:
        client = make_client()
        try:
            client.expire(hash_name, ttl_seconds)
        finally:
            client.close()


def merged_hash(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Hash contents after upserting ``updates`` over ``snapshot`` (both ``field, value``).

    One full outer join on the field: each side is computed once and both are
    one row per field, so the join is a plain shuffle by field.
    """
    old = snapshot.select("field", F.col("value").alias("_old"))
    new = updates.select("field", F.col("value").alias("_new"), F.lit(True).alias("_updated"))
    joined = old.join(new, "field", "full_outer")
    value = F.when(F.col("_updated"), F.col("_new")).otherwise(F.col("_old"))
    return joined.select("field", value.alias("value"))


class HashRowWriter:
    """Row-at-a-time sink for ``writeStream.foreach``: open a client per task, buffer
    ``field, value`` rows, write them in chunks, close the client.

    ``upsert_fields`` from ``foreachBatch`` is preferred (one value per field per
    batch); this form suits streams whose rows are already one per field.
    """

    def __init__(self, make_client: Callable[[], HashClient], hash_name: str):
        self.make_client = make_client
        self.hash_name = hash_name

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self.client = self.make_client()
        if hasattr(self.client, "generation"):
            self.client.generation = epoch_id + 1
        self.chunk: dict[str, str] = {}
        return True

    def process(self, row) -> None:
        self.chunk[row["field"]] = row["value"]
        if len(self.chunk) >= WRITE_CHUNK:
            self.client.hset(self.hash_name, self.chunk)
            self.chunk = {}

    def close(self, error) -> None:
        try:
            if error is None and self.chunk:
                self.client.hset(self.hash_name, self.chunk)
        finally:
            self.client.close()
