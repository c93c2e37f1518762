"""Reading raw log files from storage with their line numbers (files are made up for the test)."""

import gzip
import os
import tempfile

from slowscope.sources.logfiles import read_log_files


def test_line_numbers_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = [("{\"n\": %d, \"pad\": \"%s\"}" % (i, "x" * (i % 50))) if i % 7 else "" for i in range(1, 20001)]
    with open(os.path.join(folder, "big.log"), "w") as f:
        f.write("\n".join(lines) + "\n")
    with gzip.open(os.path.join(folder, "small.json.gz"), "wt") as f:
        f.write("a\n\nb\n")
    with open(os.path.join(folder, "notes.md"), "w") as f:
        f.write("skip me\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        df = read_log_files(spark, folder)
        rows = df.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    big = {r["line_number"]: r["line"] for r in rows if r["file_name"].endswith("big.log")}
    assert len(big) == 20000
    assert all(big[i] == lines[i - 1] for i in range(1, 20001))
    small = sorted((r["line_number"], r["line"]) for r in rows if r["file_name"].endswith("small.json.gz"))
    assert small == [(1, "a"), (2, ""), (3, "b")]
    assert not any(r["file_name"].endswith("notes.md") for r in rows)


def test_archive_members(spark):
    import io
    import tarfile
    import zipfile

    from slowscope.sources.archives import read_log_archives

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with zipfile.ZipFile(os.path.join(folder, "bundle.zip"), "w") as z:
        z.writestr("node1/server.log", "l1\nl2\n")
        z.writestr("node1/readme.md", "skip\n")
    data = "t1\n\nt3\n".encode()
    with tarfile.open(os.path.join(folder, "bundle.tar.gz"), "w:gz") as t:
        info = tarfile.TarInfo("logs/db.log.1")
        info.size = len(data)
        t.addfile(info, io.BytesIO(data))
    rows = sorted((r["file_name"].split("!/")[1], r["line_number"], r["line"]) for r in read_log_archives(spark, folder).collect())
    assert rows == [("logs/db.log.1", 1, "t1"), ("logs/db.log.1", 2, ""), ("logs/db.log.1", 3, "t3"), ("node1/server.log", 1, "l1"), ("node1/server.log", 2, "l2")]


def test_read_raw_logs_combines_files_and_archives(spark):
    import zipfile

    from slowscope.sources.logfiles import read_raw_logs

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "a.log"), "w") as f:
        f.write("x\ny\n")
    with zipfile.ZipFile(os.path.join(folder, "b.zip"), "w") as z:
        z.writestr("c.log", "z\n")
    got = sorted((r["file_name"].rsplit("/", 1)[-1], r["line_number"], r["line"]) for r in read_raw_logs(spark, folder).collect())
    assert got == [("a.log", 1, "x"), ("a.log", 2, "y"), ("c.log", 1, "z")]
