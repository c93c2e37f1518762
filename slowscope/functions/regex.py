"""User-supplied regular expressions, checked by the engine that runs them."""

from __future__ import annotations

import re

from pyspark.errors import IllegalArgumentException
from pyspark.sql import SparkSession

# A brace that opens neither a repetition such as {2,5} nor a class such as \\p{L}.
LITERAL_BRACE = re.compile(r"(\\[pPxN]\{[^}]*\}|\\.|\{\d+(?:,\d*)?\})|\{", re.DOTALL)


def java_pattern(pattern: str) -> str | None:
    """``pattern`` in the dialect of the JVM, or None if it is invalid.

    Searches in JSON lines often hold plain braces, which are escaped; named
    groups may be written ``(?P<name>...)``.
    """
    escaped = LITERAL_BRACE.sub(lambda m: m[1] or r"\{", pattern)
    translated = re.sub(r"\(\?P<(\w+)>", lambda m: f"(?<{m[1].replace('_', '')}>", escaped)
    translated = re.sub(r"\(\?P=(\w+)\)", lambda m: rf"\k<{m[1].replace('_', '')}>", translated)
    try:
        SparkSession.active().sparkContext._jvm.java.util.regex.Pattern.compile(translated)
    except IllegalArgumentException:
        return None
    return translated
