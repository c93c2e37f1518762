"""Shape of a command document: which fields it has and of what type, without their values.

A shape is the sorted list of the document's leaves, each written as its path and
type, so two commands have one shape exactly if they agree in all leaves. Documents
nest to any depth, which column expressions cannot follow, so the
leaves are listed by a pandas UDF; grouping and counting stay in Spark.
"""

from __future__ import annotations

import json
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Ship this module's code with the UDF, so Python workers need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WHOLE = {"find", "aggregate", "update", "insert", "delete"}  # name the target: their value is part of the shape
OPENED = {"filter", "query", "pipeline"}  # hold the query: described leaf by leaf
TYPES = {str: "string", int: "integer", float: "float", bool: "boolean", type(None): "null", dict: "object", list: "array"}
PLAIN_NAME = re.compile(r"[$\w-]+")


def leaves(path: str, value):
    """``path: type`` of every leaf below ``value``. An array stands for its first element, ``[]``; what is empty is a leaf."""
    waiting = [(path, value)]
    while waiting:
        path, value = waiting.pop()
        if not value or not isinstance(value, (dict, list)):
            yield f"{path}: {TYPES[type(value)]}"
        elif isinstance(value, list):
            waiting.append((f"{path}[]", value[0]))
        else:
            waiting.extend((f"{path}.{name(key)}", inner) for key, inner in value.items())


def name(key: str) -> str:
    """A field name as it is, or quoted if it could be taken for a path."""
    return key if PLAIN_NAME.fullmatch(key) else json.dumps(key)


def command_shape(text: str | None) -> str | None:
    """Shape of one command; text that is no JSON object is its own shape, and an empty one has none."""
    try:
        command = json.loads(text or "null")
    except (ValueError, RecursionError):
        command = None
    if not isinstance(command, dict):
        return text or None
    whole = [f"{key} = {json.dumps(command[key], sort_keys=True)}" for key in command.keys() & WHOLE]
    opened = [leaf for key in command.keys() & OPENED for leaf in leaves(key, command[key])]
    others = [f"{name(key)}: {TYPES[type(command[key])]}" for key in command.keys() - WHOLE - OPENED]
    return "; ".join(sorted(whole) + sorted(opened + others))


@F.pandas_udf(StringType())
def command_shape_udf(texts: pd.Series) -> pd.Series:
    return texts.map(command_shape)
