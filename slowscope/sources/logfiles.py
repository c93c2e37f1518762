"""Raw server log files on storage -> the ``log_lines`` table.

``spark.read.text`` splits large files into blocks that are read in
parallel; compressed files (``.gz``, ``.bz2``) are read by the codecs Spark
ships. Line numbers are not part of a text scan, so they are rebuilt in two
passes without putting a whole file in one task: rows carry their file,
the start byte of their split and a within-split order; per-split line
counts are prefix-summed per file (one row per split); each line then
adds its split's starting number to its position inside the split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from slowscope.operators.extract import LOG_NAME_PATTERN

# Archives are read member by member (see ``archives``), never as one text file.
ARCHIVE_NAME_PATTERN = r"\.(zip|tar|tgz|tbz2?|txz|tar\.(gz|bz2|xz))$"


def read_log_files(spark: SparkSession, paths: list[str] | str, only_log_names: bool = True, host: str | None = None) -> DataFrame:
    """Read raw log files as (file_name, line_number, host, received_at, line).

    ``received_at`` is the file's modification time; ``host`` is taken from the
    argument (a shipper would tag it). Undecodable bytes are replaced, lines
    are kept as read (blank ones included), and with ``only_log_names`` only
    files whose name marks them as server logs are read.
    """
    reader = spark.read.option("lineSep", "\n")
    raw = reader.text(paths if isinstance(paths, list) else [paths]).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.monotonically_increasing_id().alias("row_order"),
    )
    if only_log_names:
        raw = raw.where(F.substring_index("file_name", "/", -1).rlike(LOG_NAME_PATTERN) & ~F.lower("file_name").rlike(ARCHIVE_NAME_PATTERN))
    return number_lines(raw).select(
        "file_name", "line_number", F.lit(host).cast("string").alias("host"), "received_at", "line"
    )


def number_lines(raw: DataFrame) -> DataFrame:
    """1-based line numbers from (file_name, block_start, row_order), in two distributed passes."""
    per_block = raw.groupBy("file_name", "block_start").agg(F.count(F.lit(1)).alias("n"))
    starts = per_block.select(
        "file_name",
        "block_start",
        F.coalesce(
            F.sum("n").over(Window.partitionBy("file_name").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("before"),
    )
    within = Window.partitionBy("file_name", "block_start").orderBy("row_order")
    numbered = raw.withColumn("k", F.row_number().over(within))
    return numbered.join(starts, ["file_name", "block_start"]).withColumn(
        "line_number", (F.col("before") + F.col("k")).cast("int")
    )


def read_raw_logs(spark: SparkSession, path: str) -> DataFrame:
    """Log lines from a folder: its ``log_lines`` table if it has one, else its plain and archived log files."""
    from pyspark.errors import AnalysisException

    from slowscope.sources import tables
    from slowscope.sources.archives import read_log_archives

    if tables.table_path(spark, path, "log_lines") is not None:
        return tables.log_lines(spark, path)
    plain = read_log_files(spark, path)
    try:
        packed = read_log_archives(spark, path)
    except AnalysisException:  # no archive under the path
        return plain
    return plain.unionByName(packed)
