"""Raw log lines -> routed, typed event rows (the ingest's per-line work).

All rules are column expressions over one parse of each line, so a task
turns a split of raw text into typed rows without Python. Repeated
deliveries of one line (same file and line number, same text) are removed
after projection, so the dedup shuffle carries the narrow typed rows, not
the raw text of every line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from slowscope.functions.address import split_remote
from slowscope.functions.common import attach_row
from slowscope.functions.command import as_map, infer_operation, synthetic_hash
from slowscope.functions.logjson import (
    CORRUPT,
    attributes,
    date_text,
    envelope,
    first_nonblank,
    int_or_null,
    int_or_zero,
    is_bad_number,
    is_candidate,
    is_object_text,
    nonblank,
    present,
    trimmed_line,
)
from slowscope.functions.timeparse import with_log_time

# File names that mark server logs: '.log', '.logs', '.json' or '.txt' followed by
# the end of the name, '-', '_' or '.' (rotated names such as 'a.log.1' count).
LOG_NAME_PATTERN = r"(?i)\.(log|logs|json|txt)($|[-_.])"

AUTH_SUCCESS_PHRASES = ("successfully authenticated", "authentication succeeded")
AUTH_FAILURE_PHRASES = ("authentication failed",)

# Text that a line must hold, in any case, to be of a kind.
PHRASES = {
    "slow": ("slow query",),
    "connection": ("connection accepted", "connection ended"),
    "auth": AUTH_SUCCESS_PHRASES + AUTH_FAILURE_PHRASES,
}

LINE_KEY = ["file_name", "line_number"]


def base_name(path: str | Column = "file_name") -> Column:
    c = F.col(path) if isinstance(path, str) else path
    return F.substring_index(c, "/", -1)


def is_log_file(path: str | Column = "file_name") -> Column:
    return base_name(path).rlike(LOG_NAME_PATTERN)


def select_log_files(lines: DataFrame) -> DataFrame:
    """Per source file: base name, whether its name marks a server log, distinct line count."""
    return (
        lines.groupBy("file_name")
        .agg(F.count_distinct("line_number").alias("lines"))
        .select("file_name", base_name("file_name").alias("base_name"), is_log_file("file_name").alias("is_log"), "lines")
    )


def lines_that_may_be(lines: DataFrame, *kinds: str) -> DataFrame:
    """Lines that can turn out to be of one of ``kinds``, told by their raw text alone.

    Other lines need not be parsed. JSON may spell letters as escapes, so lines with any are kept.
    """
    text, found = F.lower("line"), F.col("line").contains("\\u")
    for kind in kinds:
        for phrase in PHRASES[kind]:
            found = found | text.contains(phrase)
    return lines.where(found)


def parse_lines(lines: DataFrame, include_skipped: bool = False) -> DataFrame:
    """Candidate lines of log files, parsed once, with their route ('slow', 'connection', 'auth', 'other')
    or rejection reason ('bad_json', 'no_time'); with ``include_skipped`` the other lines of log files
    are kept too, as kind 'skipped'.

    Columns: file_name, line_number, line, ctx, msg, c, attr (struct), date, kind, reason.
    The parse is staged over three projections so each JSON document is read once.
    """
    keep = is_log_file("file_name") if include_skipped else is_log_file("file_name") & is_candidate("line")
    step1 = lines.where(keep).select(
        "file_name", "line_number", "line", is_candidate("line").alias("candidate"),
        trimmed_line("line").endswith("}").alias("closed"),
    ).withColumn("env", F.when(F.col("candidate"), envelope("line")))
    # The reader stops after the first object, so text trailing it is caught here.
    bad_json = F.col("env").isNull() | F.col(f"env.{CORRUPT}").isNotNull() | ~F.col("closed")
    step2 = step1.select(
        "file_name", "line_number", "line", "candidate",
        (F.col("candidate") & bad_json).alias("bad_json"),
        F.when(~bad_json, F.col("env.ctx")).alias("ctx"),
        F.when(~bad_json, F.col("env.msg")).alias("msg"),
        F.when(~bad_json, F.col("env.c")).alias("c"),
        F.when(~bad_json, attributes(F.col("env.attr"))).alias("attr"),
        F.when(~bad_json, date_text(F.col("env.t"))).alias("date"),
    )
    msg = F.lower(F.col("msg"))
    is_auth_phrase = F.lit(False)
    for phrase in AUTH_SUCCESS_PHRASES + AUTH_FAILURE_PHRASES:
        is_auth_phrase = is_auth_phrase | F.coalesce(msg.contains(phrase), F.lit(False))
    date = F.col("date")
    kind = (
        F.when(~F.col("candidate"), F.lit("skipped"))
        .when(F.col("bad_json"), F.lit("rejected"))
        .when(date.isNull(), F.lit("rejected"))
        .when(F.coalesce(msg.contains("slow query"), F.lit(False)), F.lit("slow"))
        .when(F.coalesce(msg.contains("connection accepted") | msg.contains("connection ended"), F.lit(False)), F.lit("connection"))
        .when(F.coalesce(F.col("c") == "ACCESS", F.lit(False)) & is_auth_phrase, F.lit("auth"))
        .otherwise(F.lit("other"))
    )
    reason = F.when(~F.col("candidate"), F.lit(None)).when(F.col("bad_json"), F.lit("bad_json")).when(date.isNull(), F.lit("no_time"))
    return step2.select(
        "file_name", "line_number", "line", "ctx", "msg", "c", "attr", "date", kind.alias("kind"), reason.alias("reason")
    )


def _a(name: str) -> Column:
    return F.col("attr").getField(name)


def _command_text() -> Column:
    """attr.command, else attr.commandBody (Python truthiness), as compact JSON or raw text."""
    return F.coalesce(present(_a("command")), present(_a("commandBody")))


def prepare(parsed: DataFrame) -> DataFrame:
    """Add the pieces several typed columns share, each computed once per row:
    the normalised time, the command text and its top-level map."""
    df = with_log_time(parsed, "date")
    df = df.withColumn("_cmd", F.when(F.col("kind") == "slow", _command_text()))
    df = df.withColumn("_remote", F.when(F.col("kind").isin("connection", "auth"), _remote_text()))
    return df.withColumn("_cmd_map", as_map(F.col("_cmd")))


def _time_columns() -> list[Column]:
    return [F.col("timestamp"), F.col("ts_epoch")]


def slow_query_columns() -> list[Column]:
    """Typed slow-query columns of a parsed line routed 'slow'."""
    ns = nonblank(_a("ns"))
    database = F.coalesce(nonblank(_a("db")), F.when(ns.isNotNull(), F.substring_index(ns, ".", 1)), F.lit("unknown"))
    collection = F.coalesce(nonblank(_a("collection")), F.when(ns.isNotNull(), F.substring_index(ns, ".", -1)), F.lit("unknown"))
    cmd = F.col("_cmd")
    returned = F.when(present(_a("nReturned")).isNotNull(), int_or_zero(_a("nReturned"))).otherwise(int_or_zero(_a("docsReturned")))
    return [
        *_time_columns(),
        int_or_zero(_a("durationMillis")).alias("duration_ms"),
        int_or_zero(_a("docsExamined")).alias("docs_examined"),
        returned.alias("docs_returned"),
        int_or_zero(_a("keysExamined")).alias("keys_examined"),
        nonblank(_a("queryHash")).alias("server_hash"),
        database.alias("database"),
        collection.alias("collection"),
        F.coalesce(ns, F.concat(database, F.lit("."), collection)).alias("namespace"),
        F.coalesce(_a("planSummary"), F.lit("None")).alias("plan_summary"),
        F.coalesce(cmd, F.lit("{}")).alias("query_text"),
        infer_operation(_a("commandName"), F.col("_cmd_map"), _a("planSummary")).alias("operation"),
        first_nonblank(_a("connectionId"), _a("connId"), F.col("ctx")).alias("connection_id"),
        first_nonblank(_a("appName"), _a("user")).alias("username"),
    ]


SLOW_COLUMNS = [
    "file_name", "line_number", "timestamp", "ts_epoch", "duration_ms", "docs_examined", "docs_returned",
    "keys_examined", "query_hash", "database", "collection", "namespace", "plan_summary", "query_text",
    "operation", "connection_id", "username",
]


def slow_query_rows(parsed: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed slow-query rows of the lines routed 'slow' (no de-duplication); ``carry`` columns pass through."""
    rows = prepare(parsed.where(F.col("kind") == "slow")).select(*LINE_KEY, *carry, *slow_query_columns())
    rows = rows.withColumn(
        "query_hash", F.coalesce(F.col("server_hash"), synthetic_hash("database", "collection", "query_text"))
    )
    return rows.select(*SLOW_COLUMNS, *carry)


def _distinct_of_kind(parsed: DataFrame, kind: str, columns: list[Column], names: list[str]) -> DataFrame:
    """Typed rows of one kind, one per distinct line, from unstaged parsed lines.

    The kind test comes after the de-duplicating shuffle on purpose: a filter on
    the derived ``kind`` placed earlier would be pushed below the parse and
    inline the JSON parse into the filter. Rows of other kinds carry a null
    struct, so the shuffle stays narrow for them.
    """
    typed = prepare(parsed).select(
        *LINE_KEY, "kind", F.when(F.col("kind") == kind, F.struct(*columns)).alias("_row")
    )
    return typed.dropDuplicates(LINE_KEY).where(F.col("kind") == kind).select(*LINE_KEY, *[F.col(f"_row.{n}") for n in names])


def _slow_columns_with_hash() -> list[Column]:
    cols = slow_query_columns()
    server = nonblank(_a("queryHash"))
    return cols + [server.alias("_server_hash")]


def extract_slow_queries(parsed: DataFrame) -> DataFrame:
    """One typed slow-query row per distinct routed line."""
    names = [c for c in SLOW_COLUMNS if c not in LINE_KEY and c != "query_hash"]
    rows = _distinct_of_kind(parsed, "slow", slow_query_columns(), names + ["server_hash"])
    return rows.withColumn(
        "query_hash", F.coalesce(F.col("server_hash"), synthetic_hash("database", "collection", "query_text"))
    ).select(*SLOW_COLUMNS)


def operation_of_command(parsed: DataFrame) -> DataFrame:
    op = infer_operation(_a("commandName"), F.col("_cmd_map"), _a("planSummary")).alias("operation")
    return _distinct_of_kind(parsed, "slow", [op], ["operation"])


def fingerprint_slow_queries(parsed: DataFrame) -> DataFrame:
    """Synthetic hash of every slow line without a server query hash, with the namespace it hashes."""
    cols = slow_query_columns()
    names = ["namespace", "database", "collection", "operation", "query_text", "server_hash"]
    rows = _distinct_of_kind(parsed, "slow", cols, names).where(F.col("server_hash").isNull())
    return rows.select(
        *LINE_KEY,
        "namespace",
        "operation",
        "query_text",
        synthetic_hash("database", "collection", "query_text").alias("query_hash"),
    )


def _remote_text() -> Column:
    r = first_nonblank(_a("remote"), _a("client"), _a("remoteAddr"), _a("remote_address"))
    return F.when(~is_object_text(r) & ~F.coalesce(r.startswith("["), F.lit(False)) | r.rlike(r"^\[[^\]]*\]"), r)


def _connection_id() -> Column:
    return first_nonblank(_a("connectionId"), _a("connId"), F.col("ctx"))


CONNECTION_COLUMNS = [
    "file_name", "line_number", "timestamp", "ts_epoch", "event", "connection_id", "remote_address",
    "remote_port", "connection_count", "app_name", "driver",
]


def extract_connections(parsed: DataFrame) -> DataFrame:
    """One connection event row per distinct line routed 'connection'."""
    names = [c for c in CONNECTION_COLUMNS if c not in LINE_KEY]
    return _distinct_of_kind(parsed, "connection", connection_columns(), names)


def connection_columns() -> list[Column]:
    """Typed connection columns of a parsed line routed 'connection'."""
    address, port = split_remote(F.col("_remote"))
    event = F.when(F.lower(F.col("msg")).contains("connection accepted"), F.lit("accepted")).otherwise(F.lit("ended"))
    return [
        *_time_columns(),
        event.alias("event"),
        _connection_id().alias("connection_id"),
        address.alias("remote_address"),
        port.alias("remote_port"),
        int_or_null(_a("connectionCount")).alias("connection_count"),
        _a("appName").alias("app_name"),
        _a("driver").alias("driver"),
    ]


def connection_rows(parsed: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Connection event rows of the lines routed 'connection' (no de-duplication)."""
    rows = prepare(parsed.where(F.col("kind") == "connection"))
    return rows.select(*LINE_KEY, *carry, *connection_columns()).select(*CONNECTION_COLUMNS, *carry)


AUTH_COLUMNS = [
    "file_name", "line_number", "timestamp", "ts_epoch", "user", "database", "mechanism", "result",
    "connection_id", "remote_address", "remote_port", "app_name", "error",
]


def extract_authentications(parsed: DataFrame) -> DataFrame:
    """One authentication row per distinct line routed 'auth'."""
    names = [c for c in AUTH_COLUMNS if c not in LINE_KEY]
    return _distinct_of_kind(parsed, "auth", authentication_columns(), names)


def authentication_columns() -> list[Column]:
    """Typed authentication columns of a parsed line routed 'auth'."""
    user_attr = _a("user")
    user_obj = F.when(is_object_text(user_attr), F.from_json(user_attr, "map<string,string>"))
    obj_user = first_nonblank(*[user_obj.getItem(k) for k in ("user", "userName", "username", "name")])
    obj_db = F.coalesce(*[user_obj.getItem(k) for k in ("db", "dbName", "database")])
    user = F.when(user_obj.isNotNull(), obj_user).otherwise(nonblank(user_attr))
    user = F.coalesce(user, first_nonblank(_a("principalName"), _a("principal"), _a("principal_user")))
    database = F.coalesce(
        F.when(user_obj.isNotNull(), obj_db), first_nonblank(_a("db"), _a("authenticationDatabase"), _a("principalDb"))
    )
    msg = F.lower(F.col("msg"))
    success = F.lit(False)
    for phrase in AUTH_SUCCESS_PHRASES:
        success = success | msg.contains(phrase)
    address, port = split_remote(F.col("_remote"))
    return [
        *_time_columns(),
        user.alias("user"),
        database.alias("database"),
        first_nonblank(_a("mechanism"), _a("mechanismName")).alias("mechanism"),
        F.when(success, F.lit("success")).otherwise(F.lit("failure")).alias("result"),
        _connection_id().alias("connection_id"),
        address.alias("remote_address"),
        port.alias("remote_port"),
        _a("appName").alias("app_name"),
        first_nonblank(_a("error"), _a("err")).alias("error"),
    ]


def authentication_rows(parsed: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Authentication rows of the lines routed 'auth' (no de-duplication)."""
    rows = prepare(parsed.where(F.col("kind") == "auth"))
    return rows.select(*LINE_KEY, *carry, *authentication_columns()).select(*AUTH_COLUMNS, *carry)


MEASURE_ATTRS = ("durationMillis", "docsExamined", "nReturned", "docsReturned", "keysExamined")


def quarantine_reason() -> Column:
    """Why a parsed line is quarantined: bad_json, no_time, bad_number (still ingested), else null."""
    bad_number = F.lit(False)
    for name in MEASURE_ATTRS:
        bad_number = bad_number | F.coalesce(is_bad_number(_a(name)), F.lit(False))
    return F.coalesce(F.col("reason"), F.when((F.col("kind") == "slow") & bad_number, F.lit("bad_number")))


def quarantine_rows(staged: DataFrame) -> DataFrame:
    """Quarantined lines of staged (already distinct) parsed lines."""
    return staged.select(*LINE_KEY, quarantine_reason().alias("reason"), "line").where(F.col("reason").isNotNull())


def quarantine_bad_lines(parsed: DataFrame) -> DataFrame:
    """Candidate lines that cannot be used as events, with the reason; 'bad_number' lines are still ingested.

    The raw text travels through the de-duplicating shuffle only for quarantined lines.
    """
    reason = quarantine_reason()
    rows = parsed.select(*LINE_KEY, reason.alias("reason"), F.when(reason.isNotNull(), F.col("line")).alias("line"))
    return rows.dropDuplicates(LINE_KEY).where(F.col("reason").isNotNull())


def routed_rows(lines: DataFrame) -> DataFrame:
    """Every line of a log file as one row: its kind, quarantine reason and typed event columns.

    The typed columns are structs that are null unless the line was routed
    to that table; the row is what a streaming ingest appends, and the three
    tables are projections of it.
    """
    parsed = prepare(parse_lines(lines, include_skipped=True))
    reason = quarantine_reason()
    slow_cols = slow_query_columns()
    return parsed.select(
        *LINE_KEY,
        "kind",
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.col("line")).alias("line"),
        F.when(F.col("kind") == "slow", F.struct(*slow_cols)).alias("slow_raw"),
        F.when(F.col("kind") == "connection", F.struct(*connection_columns())).alias("connection"),
        F.when(F.col("kind") == "auth", F.struct(*authentication_columns())).alias("auth"),
    ).withColumn(
        "slow",
        F.when(
            F.col("slow_raw").isNotNull(),
            F.col("slow_raw").withField(
                "query_hash",
                F.coalesce(
                    F.col("slow_raw.server_hash"),
                    synthetic_hash("slow_raw.database", "slow_raw.collection", "slow_raw.query_text"),
                ),
            ),
        ),
    ).drop("slow_raw")


def assign_file_ids(lines: DataFrame, existing: DataFrame) -> DataFrame:
    """Extend the file map: reuse the id of a known path, give new log files max(id)+1, +2, ...

    New files are numbered in byte order of their names without a global
    single-task window: names are range-partitioned and sorted, each
    partition numbers its own rows, and the per-partition counts (one row
    per partition) give each partition its starting offset.
    """
    known = existing.select("file_id", "file_path")
    names = lines.where(is_log_file("file_name")).select(F.col("file_name").alias("file_path")).distinct()
    new = names.join(known.select("file_path").distinct(), on="file_path", how="left_anti")
    base = existing.agg(F.coalesce(F.max("file_id"), F.lit(0)).cast("bigint").alias("base"))
    numbered = _dense_number(new, "file_path")
    new_rows = attach_row(numbered, base).select(
        (F.col("base") + F.col("n")).cast("bigint").alias("file_id"), "file_path", F.lit(True).alias("is_new")
    )
    old_rows = known.select("file_id", "file_path", F.lit(False).alias("is_new"))
    return old_rows.unionByName(new_rows)


def _dense_number(df: DataFrame, order_col: str) -> DataFrame:
    """1-based position of each row in ascending ``order_col`` order (values distinct)."""
    ranged = df.repartitionByRange(order_col).withColumn("pid", F.spark_partition_id())
    local = ranged.withColumn("k", F.row_number().over(Window.partitionBy("pid").orderBy(order_col)))
    sizes = local.groupBy("pid").agg(F.count(F.lit(1)).alias("cnt"))
    offsets = sizes.select("pid", (F.sum("cnt").over(Window.orderBy("pid")) - F.col("cnt")).alias("offset"))
    return local.join(F.broadcast(offsets), on="pid").select(df.columns + [(F.col("offset") + F.col("k")).alias("n")])


def extended_file_map(lines: DataFrame, existing: DataFrame) -> DataFrame:
    """file_path -> file_id lookup for the files of this ingest (smallest existing id for a known path)."""
    ids = assign_file_ids(lines, existing)
    return ids.groupBy("file_path").agg(F.min("file_id").alias("file_id"))
