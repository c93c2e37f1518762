"""Parsing of one server log line into typed columns, all as Catalyst expressions.

A line is parsed once into a shallow envelope whose fields are declared as
STRING: Spark then keeps a nested object or array as its compact JSON text
in the original key order, and a malformed line fills the corrupt-record
column instead of failing the task. ``attr`` is parsed a second time into
the fixed set of attributes the event tables need.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CORRUPT = "_corrupt_record"

ENVELOPE_SCHEMA = f"t string, s string, c string, ctx string, msg string, attr string, {CORRUPT} string"

# Attribute names read from ``attr`` by the slow-query, connection and authentication projections.
ATTR_FIELDS = (
    "ns", "db", "collection", "command", "commandBody", "commandName", "planSummary",
    "durationMillis", "docsExamined", "nReturned", "docsReturned", "keysExamined", "queryHash",
    "appName", "user", "connectionId", "connId",
    "remote", "client", "remoteAddr", "remote_address", "connectionCount", "driver",
    "principalName", "principal", "principal_user", "authenticationDatabase", "principalDb",
    "mechanism", "mechanismName", "error", "err",
)

ATTR_SCHEMA = "struct<" + ", ".join(f"`{f}`: string" for f in ATTR_FIELDS) + ">"

# Measures of a slow query and the attribute each is read from.
MEASURES = (
    ("duration_ms", "durationMillis"),
    ("docs_examined", "docsExamined"),
    ("keys_examined", "keysExamined"),
)


def trimmed_line(line: str | Column = "line") -> Column:
    c = F.col(line) if isinstance(line, str) else line
    # Trimming builds an index of all characters, so lines that need none are told first.
    return F.when(c.startswith("{") & c.endswith("}"), c).otherwise(F.trim(c, F.lit(" \t\r\n\f\u000b")))


def is_candidate(line: str | Column = "line") -> Column:
    """A line worth parsing: after trimming white space it starts with '{'."""
    return trimmed_line(line).startswith("{")


def envelope(line: str | Column = "line") -> Column:
    # Strict JSON: no single-quoted strings (the reader allows them by default).
    options = {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE", "allowSingleQuotes": "false"}
    return F.from_json(trimmed_line(line), ENVELOPE_SCHEMA, options)


def attributes(attr_text: Column) -> Column:
    """Parse the ``attr`` text into the fixed attribute struct (null unless it is an object)."""
    return F.when(F.ltrim(attr_text).startswith("{"), F.from_json(attr_text, ATTR_SCHEMA))


def is_object_text(c: Column) -> Column:
    return F.coalesce(F.ltrim(c).startswith("{"), F.lit(False))


def nonblank(c: Column) -> Column:
    """null for null or ''."""
    return F.when(c != "", c)


def first_nonblank(*cols: Column) -> Column:
    return F.coalesce(*[nonblank(c) for c in cols])


def present(c: Column) -> Column:
    """Python truthiness of a JSON value held as text: not null, '', {}, [], 0 or false."""
    return F.when(~c.isin("", "{}", "[]", "0", "false", "null"), c)


PLAIN_DATE = r'\A\{"\$date":"[^"\\\x00-\x1F]+"\}\z'  # the usual form, read without a parse


def date_text(t_text: Column) -> Column:
    """t.$date when t is an object and $date a non-empty value, else null."""
    inner = F.from_json(t_text, "struct<`$date`: string>").getField("$date")
    plain = F.substring(t_text, F.lit(11), F.length(t_text) - 12)
    return F.when(t_text.rlike(PLAIN_DATE), plain).when(is_object_text(t_text), F.when(inner != "", inner))


INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
NUMBER_TEXT = r"^\s*-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$"


def int_or_zero(c: Column) -> Column:
    """Integer value of a number or integer text; anything else 0."""
    return F.coalesce(int_or_null(c), F.lit(0))


def int_or_null(c: Column) -> Column:
    return F.when(c.rlike(INTEGER_TEXT), F.trim(c).try_cast("int"))


def is_bad_number(c: Column) -> Column:
    """Present and non-null, yet neither a number nor integer text."""
    return c.isNotNull() & (c != "null") & ~c.rlike(NUMBER_TEXT)
