"""Versioned dataset folders that many ingests can write at the same time.

Every ingest writes its own rows under ``<root>/<table>/version=<id>/`` and then
commits all of them at once with one empty marker in ``<root>/_commits``. Readers
list the markers and read only committed versions, so a stopped ingest leaves
nothing that anyone sees. Nothing is rewritten or deleted: a version names the
files whose older rows it replaces (``covered``), and readers leave those out.

New source files get their ids from a list of claims, before any event row is
written. Claims are numbered, and a number can be taken once: of two ingests that
overlap, the later one sees the other's claims and numbers its files after them.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

COMMITS = "_commits"
BASE = "base"  # note of a version that holds every live row
BEFORE = "before="  # note of a version that archived all rows with an earlier epoch second
COPIES = "copies"  # note of a version that removed files whose events others hold too


@dataclass(frozen=True)
class Commit:
    """A committed version; ``note`` is empty, ``BASE``, ``COPIES`` or ``BEFORE`` with an epoch second."""

    version: str
    note: str = ""

    @property
    def before(self) -> int | None:
        return int(self.note.removeprefix(BEFORE)) if self.note.startswith(BEFORE) else None


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Sorted names in a folder; none if it does not exist."""
    fs, path = _fs(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def publish(spark: SparkSession, path: str, text: str) -> bool:
    """Create a file with its whole text, unless the name is taken; says whether it was created.

    The text is written under another name first. A link (local disks) or a rename
    (other file systems) then gives it the name in one step.
    """
    jvm = spark.sparkContext._jvm
    draft = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hdraft = _fs(spark, draft)
    out = fs.create(hdraft, False)
    out.write(bytearray(text.encode()))
    out.close()
    try:
        if fs.getUri().getScheme() == "file":
            local = lambda p: jvm.java.nio.file.Paths.get(jvm.org.apache.hadoop.fs.Path(p).toUri().getPath(), spark.sparkContext._gateway.new_array(jvm.java.lang.String, 0))
            jvm.java.nio.file.Files.createLink(local(path), local(draft))
        else:
            context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
            options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
            context.rename(hdraft, jvm.org.apache.hadoop.fs.Path(path), options)
        return True
    except Py4JJavaError as error:
        if "AlreadyExists" in error.java_exception.getClass().getName():
            return False
        raise
    finally:
        fs.delete(hdraft, False)


def commits(spark: SparkSession, root: str) -> list[Commit]:
    """The committed versions in the order of their commits."""
    found = [Commit(*name.split("~")[1:]) for name in names_in(spark, f"{root.rstrip('/')}/{COMMITS}")]
    return list(dict.fromkeys(found))


def live_commits(spark: SparkSession, root: str, committed: list[Commit] | None = None) -> list[Commit]:
    """Commits a reader needs, in the order in which they replace each other's rows.

    The newest base stands for the versions it was made from and comes first.
    Others stay live, also one that was begun before the base and committed
    after it, or while it was being written.
    """
    every = commits(spark, root) if committed is None else committed
    for base in reversed(every):
        if base.note == BASE:
            contained = set(contained_versions(spark, root, base.version))
            return [base, *(c for c in every if c != base and c.version not in contained)]
    return every


def new_version() -> str:
    """Id of a version about to be written."""
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:12]}"


def commit(spark: SparkSession, root: str, version: str, note: str = "") -> None:
    """Publish a fully written version by creating its marker.

    The marker's number is taken now, not when the version was begun, so markers
    sort by commit. Two commits at the same moment may share a number; their ids then decide, for every reader alike.
    """
    number = len(names_in(spark, f"{root.rstrip('/')}/{COMMITS}"))
    fs, marker = _fs(spark, f"{root.rstrip('/')}/{COMMITS}/n{number:09d}~{version}~{note}")
    fs.create(marker, False).close()


def contained_versions(spark: SparkSession, root: str, version: str) -> list[str]:
    """The versions that a base was made from, or that an archiving or clean-up run worked on."""
    return read_text(spark, f"{root.rstrip('/')}/contained/{version}").split()


def commit_upkeep(spark: SparkSession, root: str, version: str, note: str, seen: list[Commit]) -> bool:
    """Publish a compaction, an archiving run or a clean-up that worked on the ``seen`` commits.

    Such runs follow each other: of two that began from the same one, only the first
    counts, and False tells the other to start again. If the first stopped between its claim
    and its commit, it had written everything, so its commit is made here.
    """
    root, earlier = root.rstrip("/"), [c.version for c in seen if c.note]
    publish(spark, f"{root}/contained/{version}", "\n".join(c.version for c in seen))
    turn = f"{root}/upkeep/after-{earlier[-1] if earlier else 'start'}"
    first = publish(spark, turn, f"{version} {note}")
    if not first:
        version, note = read_text(spark, turn).split()
    if Commit(version, note) not in commits(spark, root):
        commit(spark, root, version, note)
    return first


def start_from(spark: SparkSession, root: str, other: str) -> None:
    """Let a new dataset begin with the tables of ``other``, which are read where they lie."""
    if not publish(spark, f"{root.rstrip('/')}/origin", other) and origin(spark, root) != other:
        raise ValueError(f"{root} already starts from {origin(spark, root)}")


def origin(spark: SparkSession, root: str) -> str | None:
    """The dataset folder that this one started from."""
    fs, path = _fs(spark, f"{root.rstrip('/')}/origin")
    return read_text(spark, path.toString()) if fs.exists(path) else None


CLAIM = "file_id bigint, file_path string"


def last_claim(spark: SparkSession, root: str) -> tuple[int, DataFrame]:
    """Number of the last claim, and the files whose ids were claimed and not yet committed when it was made."""
    taken = [name for name in names_in(spark, f"{root.rstrip('/')}/claims") if name.startswith("n") and name[1:].isdigit()]
    if not taken:
        return 0, spark.createDataFrame([], CLAIM)
    return int(taken[-1][1:]), spark.read.schema(CLAIM).parquet(read_text(spark, f"{root.rstrip('/')}/claims/{taken[-1]}"))


def claim(spark: SparkSession, root: str, number: int, files: DataFrame) -> bool:
    """Claim the ids of ``files (file_id, file_path)`` under ``number``; False if another ingest took that number."""
    rows = f"{root.rstrip('/')}/claims/files-{uuid.uuid4().hex}"
    files.write.parquet(rows)
    return publish(spark, f"{root.rstrip('/')}/claims/n{number:09d}", rows)
