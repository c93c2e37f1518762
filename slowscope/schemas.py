"""Table schemas and domain constants shared by every module."""

from __future__ import annotations

from pyspark.sql import types as T

# Databases that belong to the server itself rather than to applications.
SYSTEM_DATABASES = ("admin", "local", "config", "$external", "unknown")

# Internal or administrative accounts left out of user activity reports.
SYSTEM_USERS = ("__system", "admin", "root", "mongodb", "system")

SLOW_QUERIES = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("ts_epoch", T.LongType()),
        T.StructField("duration_ms", T.IntegerType()),
        T.StructField("docs_examined", T.IntegerType()),
        T.StructField("docs_returned", T.IntegerType()),
        T.StructField("keys_examined", T.IntegerType()),
        T.StructField("query_hash", T.StringType()),
        T.StructField("database", T.StringType()),
        T.StructField("collection", T.StringType()),
        T.StructField("namespace", T.StringType()),
        T.StructField("plan_summary", T.StringType()),
        T.StructField("query_text", T.StringType()),
        T.StructField("operation", T.StringType()),
        T.StructField("connection_id", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("file_offset", T.LongType()),
        T.StructField("line_number", T.IntegerType()),
        T.StructField("line_length", T.IntegerType()),
        T.StructField("file_id", T.LongType()),
    ]
)

AUTHENTICATIONS = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("ts_epoch", T.LongType()),
        T.StructField("user", T.StringType()),
        T.StructField("database", T.StringType()),
        T.StructField("mechanism", T.StringType()),
        T.StructField("result", T.StringType()),
        T.StructField("connection_id", T.StringType()),
        T.StructField("remote_address", T.StringType()),
        T.StructField("remote_port", T.IntegerType()),
        T.StructField("app_name", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("file_offset", T.LongType()),
        T.StructField("line_number", T.IntegerType()),
        T.StructField("file_id", T.LongType()),
    ]
)

CONNECTIONS = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("ts_epoch", T.LongType()),
        T.StructField("event", T.StringType()),
        T.StructField("connection_id", T.StringType()),
        T.StructField("remote_address", T.StringType()),
        T.StructField("remote_port", T.IntegerType()),
        T.StructField("connection_count", T.IntegerType()),
        T.StructField("app_name", T.StringType()),
        T.StructField("driver", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("file_offset", T.LongType()),
        T.StructField("line_number", T.IntegerType()),
        T.StructField("file_id", T.LongType()),
    ]
)

SOURCE_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

LOG_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_number", T.IntegerType()),
        T.StructField("host", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

CURRENTOP_SNAPSHOTS = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("host", T.StringType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

QUARANTINE = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_number", T.IntegerType()),
        T.StructField("reason", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

INGEST_RUNS = T.StructType(
    [
        T.StructField("ingest_id", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("lines", T.LongType()),
        T.StructField("slow_rows", T.LongType()),
        T.StructField("connection_rows", T.LongType()),
        T.StructField("auth_rows", T.LongType()),
        T.StructField("rejected_lines", T.LongType()),
    ]
)

TABLE_SCHEMAS = {
    "slow_queries": SLOW_QUERIES,
    "authentications": AUTHENTICATIONS,
    "connections": CONNECTIONS,
    "source_files": SOURCE_FILES,
    "log_lines": LOG_LINES,
    "currentop_snapshots": CURRENTOP_SNAPSHOTS,
    "quarantine": QUARANTINE,
    "ingest_runs": INGEST_RUNS,
}
