"""Dataset-level runners of the ingest family: ``(spark, dataset_dir) -> DataFrame``.

``dataset_dir`` holds the raw ``log_lines`` and the dataset being extended
(its ``source_files`` and event tables). Jobs that write create a new
dataset under the session's shared working folder and never touch the
input folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slowscope.operators import extract as X
from slowscope.plans import ingest as I
from slowscope.sources import tables as T


def _parsed(spark: SparkSession, dataset_dir: str, kind: str | None = None) -> DataFrame:
    """Parsed lines; with ``kind`` only those that may be of it."""
    lines = T.log_lines(spark, dataset_dir)
    return X.parse_lines(X.lines_that_may_be(lines, kind) if kind else lines)


def extract_slow_queries(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return X.extract_slow_queries(_parsed(spark, dataset_dir, "slow"))


def operation_of_command(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return X.operation_of_command(_parsed(spark, dataset_dir, "slow"))


def fingerprint_slow_queries(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return X.fingerprint_slow_queries(_parsed(spark, dataset_dir, "slow"))


def extract_connections(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return X.extract_connections(_parsed(spark, dataset_dir, "connection"))


def extract_authentications(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return X.extract_authentications(_parsed(spark, dataset_dir, "auth"))


def quarantine_bad_lines(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return X.quarantine_bad_lines(_parsed(spark, dataset_dir))


def select_log_files(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return X.select_log_files(T.log_lines(spark, dataset_dir))


def assign_file_ids(spark: SparkSession, dataset_dir: str, out_dir: str | None = None) -> DataFrame:
    """Extended file map; it is persisted (written, then read back) for later runs."""
    ids = X.assign_file_ids(T.log_lines(spark, dataset_dir), T.source_files(spark, dataset_dir))
    path = out_dir or f"{I.new_dataset_dir(spark)}/file_map"
    ids.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def ingest_server_logs(spark: SparkSession, dataset_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the whole ingest of ``log_lines`` on top of the dataset in ``dataset_dir``."""
    target = out_dir or I.new_dataset_dir(spark)
    return I.ingest(spark, T.log_lines(spark, dataset_dir), target, base_dir=dataset_dir)


def merge_reingested_files(spark: SparkSession, dataset_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the new ingest into the dataset and report row counts per file id."""
    target = out_dir or I.new_dataset_dir(spark)
    I.ingest(spark, T.log_lines(spark, dataset_dir), target, base_dir=dataset_dir)
    return I.merged_file_counts(spark, target)


def _line_stream(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """The dataset's log lines read as a file stream (each new file is new input)."""
    from slowscope.schemas import LOG_LINES

    path = T.table_path(spark, dataset_dir, "log_lines")
    if path is None:
        raise FileNotFoundError(f"no log_lines table in {dataset_dir}")
    reader = spark.readStream.schema(LOG_LINES).option("maxFilesPerTrigger", 1)
    if path.endswith(".parquet"):
        # A table stored as one file: stream its folder, restricted to that file name.
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _streamed(spark: SparkSession, dataset_dir: str, out_dir: str | None) -> str:
    """Stream the dataset's log lines on top of its tables until all are read."""
    from slowscope.sources import dataset
    from slowscope.streaming import tail

    out = out_dir or I.new_dataset_dir(spark)
    dataset.start_from(spark, out, dataset_dir)
    tail.start_tail(_line_stream(spark, dataset_dir), out, f"{out}/_checkpoint", available_now=True).awaitTermination()
    return out


def tail_server_logs(spark: SparkSession, dataset_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the log lines into the event tables; report per file."""
    from slowscope.streaming import tail

    return tail.tail_report(spark, _streamed(spark, dataset_dir, out_dir))


def live_workload_report(spark: SparkSession, dataset_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load per namespace over the stored tables and the streamed log lines."""
    from slowscope.streaming import tail

    return tail.live_workload_report(spark, _streamed(spark, dataset_dir, out_dir))


def streaming_namespace_buckets(spark: SparkSession, dataset_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the log lines and return the final five-minute windows."""
    from slowscope.streaming import buckets

    return buckets.namespace_buckets(spark, _streamed(spark, dataset_dir, out_dir))


def ingest_in_parallel(spark: SparkSession, dataset_dir: str, writers: int = 4, out_dir: str | None = None) -> DataFrame:
    """Share the log files out among several ingests that run at the same time; report rows per path."""
    from concurrent.futures import ThreadPoolExecutor

    from slowscope.sources import dataset

    out, lines = out_dir or I.new_dataset_dir(spark), T.log_lines(spark, dataset_dir)
    dataset.start_from(spark, out, dataset_dir)
    used = max(T.read_table(spark, dataset_dir, name).agg(F.coalesce(F.max("file_id"), F.lit(0))).first()[0] for name in T.EVENT_TABLES)
    share = lambda i: lines.where(F.pmod(F.xxhash64("file_name"), F.lit(writers)) == i)
    with ThreadPoolExecutor(writers) as pool:
        list(pool.map(lambda i: I.ingest(spark, share(i), out, above=used), range(writers)))
    return I.rows_per_path(spark, out)


def dataset_manifest(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Rows and time range of every file in each event table."""
    from slowscope.sources import manifest

    return manifest.dataset_manifest(manifest.live_ranges(spark, dataset_dir), T.source_files(spark, dataset_dir))


def expire_old_events(spark: SparkSession, dataset_dir: str, keep_days: int = 7, as_of: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Archive old events of a new dataset that starts from this one; report rows per table and file."""
    from slowscope.plans import retention
    from slowscope.sources import dataset

    out = out_dir or I.new_dataset_dir(spark)
    dataset.start_from(spark, out, dataset_dir)
    return retention.expire_old_events(spark, out, keep_days, as_of)


def remove_copied_files(spark: SparkSession, dataset_dir: str, out_dir: str | None = None) -> DataFrame:
    """Remove files whose events other files hold too from a new dataset that starts from this one; report per file."""
    from slowscope.plans import copies
    from slowscope.sources import dataset

    out = out_dir or I.new_dataset_dir(spark)
    dataset.start_from(spark, out, dataset_dir)
    return copies.remove_copied_files(spark, out)


def refresh_daily_rollup(spark: SparkSession, dataset_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the daily rollup of the dataset's slow queries, ingest its log lines and bring the rollup up to date."""
    from slowscope.plans import rollup
    from slowscope.sources import dataset

    out = out_dir or I.new_dataset_dir(spark)
    dataset.start_from(spark, out, dataset_dir)
    rollup.refresh_daily_rollup(spark, out)
    I.ingest(spark, T.log_lines(spark, dataset_dir), out)
    return rollup.refresh_daily_rollup(spark, out)
