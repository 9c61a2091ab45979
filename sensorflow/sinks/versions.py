"""Tables that readers see whole: the previous result or the new one, never a mixture.

Every write goes to a new folder under ``runs``. Only when all of it is there, a row
in the small table ``versions`` names it; readers follow the row with the highest
version. A run that breaks off before leaves no row, so it can be repeated. Streams
use the number of their micro-batch as version: a batch that runs again takes the
place of its first attempt.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

POINTER = "version long, run string"


class Versions:
    """Versions of one or more tables in the folder ``path``. One job at a time may write."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")
        self.own: dict[int, str] = {}     # runs written by this object

    def runs(self, spark: SparkSession) -> dict[int, str]:
        """The run that stands for each version."""
        try:
            rows = spark.read.schema(POINTER).parquet(f"{self.path}/versions").collect()
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        return dict(sorted(map(tuple, rows)))

    def write(self, version: int | None = None, partition_by: dict[str, str] | None = None, **tables: DataFrame) -> int:
        """Write ``tables`` and publish them together, by default as the version after the last.

        ``partition_by`` names a column for tables that are to have a folder for each of its values.
        """
        spark = next(iter(tables.values())).sparkSession
        if version is None:
            version = max(self.runs(spark), default=-1) + 1
        run = uuid.uuid4().hex
        for name, table in tables.items():
            column = (partition_by or {}).get(name)
            writer = table.write.partitionBy(column) if column else table.write
            writer.parquet(f"{self.path}/runs/{run}/{name}")
        spark.createDataFrame([(version, run)], POINTER).coalesce(1).write.mode("append").parquet(f"{self.path}/versions")
        self.own[version] = run
        return version

    def read(self, spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
        """``table`` as last published, or as of the last version below ``before``; None if there is none."""
        runs = [run for version, run in self.runs(spark).items() if before is None or version < before]
        return spark.read.parquet(f"{self.path}/runs/{runs[-1]}/{table}") if runs else None

    def read_all(self, spark: SparkSession, table: str) -> DataFrame:
        """The rows of ``table`` in all versions, as streams leave them."""
        return spark.read.parquet(*[f"{self.path}/runs/{run}/{table}" for run in self.runs(spark).values()])

    def forget(self, spark: SparkSession, table: str, before: int) -> None:
        """Delete ``table`` in versions below ``before`` that this object wrote, once nobody needs them."""
        for version in [v for v in self.own if v < before]:
            folder = spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/runs/{self.own.pop(version)}/{table}")
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
