"""Text-file inputs with a fixed one-column schema.

Lines are split on ``\\n`` only, so a trailing ``\\r`` stays part of its line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINE_SCHEMA = "value string"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Batch scan of text files: one row per line, column ``value``."""
    return spark.read.format("text").schema(LINE_SCHEMA).option("lineSep", "\n").load(path)


def _lines_of_files(files: DataFrame, root: str) -> DataFrame:
    """Explode whole-file rows into ``source_file, line_no, value``.

    ``\n`` ends a line, also the last one if the file ends with it; a last line
    without it counts as well. An empty file has no lines. ``source_file`` is the file's path relative
    to the landing root.
    """
    rel = _relative_path(root)
    parts = F.split(F.col("value"), "\n", -1)
    lines = F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    return (files.select(rel.alias("source_file"), F.posexplode(lines).alias("pos", "value"))
            .select("source_file", (F.col("pos") + 1).cast("int").alias("line_no"), "value"))


def _relative_path(root: str):
    """The scanned file's path relative to ``root``, as the file system names it."""
    marker = _strip_scheme(root.rstrip("/")) + "/"
    # Spark reports paths percent-encoded; a plus sign in them is a plus sign.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return path.substr(F.instr(path, marker) + F.lit(len(marker)), F.lit(1 << 20))


def _strip_scheme(path: str) -> str:
    """``file:/a/b`` or ``hdfs://nn/a/b`` to the path part ``/a/b``."""
    if "://" in path:
        rest = path.split("://", 1)[1]
        return "/" + rest.split("/", 1)[1] if "/" in rest else "/"
    if ":" in path.split("/", 1)[0]:
        return path.split(":", 1)[1]
    return path


def read_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Batch read of every file under a landing folder: ``source_file, line_no, value``.

    Files are split across tasks like any text scan, so one huge file is read in
    parallel. Line numbers stay exact: each split's lines are counted, a running
    sum over the splits of a file (a table of one row per split) gives the
    split's first line number, and a row's position inside its split comes from
    its row id, which increases in read order within a task.
    """
    raw = (spark.read.format("text").schema(LINE_SCHEMA).option("lineSep", "\n")
           .option("recursiveFileLookup", "true").load(root))
    d = raw.select("value", _relative_path(root).alias("source_file"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_row"))
    splits = d.groupBy("source_file", "_block").agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
    earlier = Window.partitionBy("source_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("source_file", "_block", "_first",
                           F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    numbered = d.join(splits, ["source_file", "_block"])
    line_no = (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast("int")
    return numbered.select("source_file", line_no.alias("line_no"), "value")


def stream_landing_files(spark: SparkSession, root: str, max_files_per_trigger: int | None = None
                         ) -> DataFrame:
    """Streaming read of a landing folder, one row per line of each new file.

    Each file is read whole (landing files are modest: a few thousand lines),
    so line numbers are exact and no line is split across tasks.
    """
    reader = (spark.readStream.schema(LINE_SCHEMA).option("wholetext", "true")
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _lines_of_files(reader.format("text").load(root), root)
