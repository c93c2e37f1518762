"""Log files packed in archives (.zip, .tar, .tar.gz, .tgz, .tar.bz2, .tbz2) -> ``log_lines`` rows.

Each archive is read as one binary record and unpacked by ``mapInPandas``
on an executor; members are streamed line by line out of the archive, so
nothing is written to local disk and member paths are only used as names.
Members whose names do not mark them as server logs are skipped.
"""

from __future__ import annotations

import io
import re
import sys
import tarfile
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slowscope.schemas import LOG_LINES

# Ship this module's code with the tasks, so Python workers need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Same rule as for plain files: '.log', '.logs', '.json' or '.txt' then end, '-', '_' or '.'.
MEMBER_PATTERN = re.compile(r"\.(log|logs|json|txt)($|[-_.])", re.IGNORECASE)
ARCHIVE_GLOB = "*.{zip,tar,tgz,tbz2,gz,bz2}"
BATCH_ROWS = 10000


def _members(name: str, data: bytes) -> Iterator[tuple[str, io.BufferedIOBase]]:
    lower = name.lower()
    if lower.endswith(".zip"):
        with zipfile.ZipFile(io.BytesIO(data)) as z:
            for info in z.infolist():
                if not info.is_dir():
                    with z.open(info) as fh:
                        yield info.filename, fh
        return
    with tarfile.open(fileobj=io.BytesIO(data), mode="r:*") as t:
        for member in t:
            if member.isfile():
                fh = t.extractfile(member)
                if fh is not None:
                    yield member.name, fh


def _lines_of_archives(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    out = {"file_name": [], "line_number": [], "host": [], "received_at": [], "line": []}

    def flush():
        frame = pd.DataFrame(out)
        for key in out:
            out[key] = []
        return frame

    for batch in batches:
        for path, content, mtime in zip(batch["path"], batch["content"], batch["modificationTime"]):
            for member, fh in _members(path, content):
                if not MEMBER_PATTERN.search(member.rsplit("/", 1)[-1]):
                    continue
                for number, raw in enumerate(fh, start=1):
                    out["file_name"].append(f"{path}!/{member}")
                    out["line_number"].append(number)
                    out["host"].append(None)
                    out["received_at"].append(mtime)
                    out["line"].append(raw.decode("utf-8", errors="replace").rstrip("\n"))
                    if len(out["line"]) >= BATCH_ROWS:
                        yield flush()
    if out["line"]:
        yield flush()


def read_log_archives(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Lines of every log member of the archives under ``paths`` (file_name = 'archive!/member')."""
    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", ARCHIVE_GLOB)
        .option("recursiveFileLookup", "true")
        .load(paths if isinstance(paths, list) else [paths])
        .where(F.lower("path").rlike(r"\.(zip|tar|tgz|tbz2|tar\.gz|tar\.bz2)$"))
    )
    # One archive per partition: each is unpacked by one task, different archives in parallel.
    spread = archives.repartition(max(1, spark.sparkContext.defaultParallelism), "path")
    return spread.select("path", "content", "modificationTime").mapInPandas(_lines_of_archives, LOG_LINES)
