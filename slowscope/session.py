"""Session helpers: sensible defaults and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app_name: str = "slowscope", shuffle_partitions: int = 8) -> SparkSession:
    """Create (or reuse) a session tuned for the report workload.

    AQE coalesces small shuffles and splits skewed ones at run time; the
    session time zone is pinned to UTC because every stored time is an epoch
    second or an ISO text with its own offset.
    """
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, exports and streaming state.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session with
    no such setting gets a fresh private folder, which is then registered as
    the session's checkpoint folder so later calls agree.
    """
    sc = spark.sparkContext
    jdir = sc._jsc.sc().getCheckpointDir()
    configured = jdir.get() if jdir.isDefined() else sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="slowscope-")
    sc.setCheckpointDir(local)
    jdir = sc._jsc.sc().getCheckpointDir()
    return jdir.get().rstrip("/") if jdir.isDefined() else local


def new_output_path(spark: SparkSession, kind: str) -> str:
    """A fresh, unique output folder under the shared working folder."""
    return os.path.join(work_dir(spark), kind, uuid.uuid4().hex)


def stored(df: DataFrame, kind: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to the shared working folder and read it back.

    The copy cuts the lineage: it survives lost executors, and later steps
    that use it twice do not compute it twice.
    """
    path = new_output_path(df.sparkSession, kind)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
