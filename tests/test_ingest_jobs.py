"""Whole ingest, merge and streaming jobs on small made-up log files."""

import datetime as dt
import tempfile

import pytest
from slowscope.schemas import LOG_LINES
from slowscope.session import work_dir
from slowscope.sources import dataset
from slowscope.sources import tables as T
from slowscope.streaming import tail

D = '"t":{"$date":"2024-03-05T10:%02d:00Z"}'


def make_lines(spark, files):
    """files: {name: [text, ...]}; each line also delivered a second time, later."""
    rows = []
    base = dt.datetime(2024, 3, 5, tzinfo=dt.timezone.utc)
    for name, texts in files.items():
        for i, text in enumerate(texts, start=1):
            rows.append((name, i, "h", base + dt.timedelta(minutes=i), text))
            if i % 2 == 0:
                rows.append((name, i, "h", base + dt.timedelta(days=2, minutes=i), text))
    return spark.createDataFrame(rows, LOG_LINES)


def slow(minute, ns="shop.orders", dur=100):
    return '{' + D % minute + ',"c":"COMMAND","msg":"Slow query","attr":{"ns":"' + ns + '","durationMillis":' + str(dur) + ',"command":{"find":"o","filter":{"a":1}},"queryHash":"AB12CD34"}}'


def conn(minute):
    return '{' + D % minute + ',"c":"NETWORK","msg":"Connection accepted","attr":{"remote":"10.0.0.9:5000","connectionId":4}}'


def auth(minute):
    return '{' + D % minute + ',"c":"ACCESS","msg":"Successfully authenticated","attr":{"user":"u","mechanism":"X509"}}'


FILES = {
    "/logs/a.log": [slow(1), conn(2), "garbage", auth(3), '{"t":"x","msg":"Slow query"}', slow(4, dur=7)],
    "/logs/b.json": [slow(5, "crm.people"), "", '{"msg":'],
    "/logs/notes.md": [slow(6)],
}


def test_names_are_taken_once(spark, tmp_path):
    (tmp_path / "names").mkdir()
    assert dataset.publish(spark, f"{tmp_path}/names/n1", "first") and not dataset.publish(spark, f"{tmp_path}/names/n1", "second")
    assert dataset.read_text(spark, f"{tmp_path}/names/n1") == "first" and dataset.names_in(spark, f"{tmp_path}/names") == ["n1"]


def test_versions_keep_commit_order_and_survive_compaction(spark, tmp_path):
    root = str(tmp_path / "versions")
    dataset.commit(spark, root, "first")
    seen = dataset.commits(spark, root)
    # ``late`` was begun before the base and is committed while the base is being written.
    dataset.commit(spark, root, "late")
    assert dataset.commit_upkeep(spark, root, "whole", dataset.BASE, seen)
    dataset.commit(spark, root, "other")
    assert [c.version for c in dataset.commits(spark, root)] == ["first", "late", "whole", "other"]
    assert [c.version for c in dataset.live_commits(spark, root)] == ["whole", "late", "other"]
    # Another run of upkeep that began from the same commits has to start again.
    assert not dataset.commit_upkeep(spark, root, "again", dataset.BASE, seen)
    assert len(dataset.commits(spark, root)) == 4


def test_stream_settings_stay_in_the_stream(spark, monkeypatch):
    """Batches run with the settings that keep their cost per line low; the caller's session keeps its own."""
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    make_lines(spark, FILES).write.parquet(f"{work}/in")
    before, during = {name: spark.conf.get(name) for name in tail.SETTINGS}, []
    monkeypatch.setattr(tail, "append_lines", lambda batch, *_: during.append({name: batch.sparkSession.conf.get(name) for name in tail.SETTINGS}))
    tail.start_tail(spark.readStream.schema(LOG_LINES).parquet(f"{work}/in"), f"{work}/out", f"{work}/ckpt", available_now=True).awaitTermination()
    assert during == [tail.SETTINGS]
    assert {name: spark.conf.get(name) for name in tail.SETTINGS} == before != tail.SETTINGS


def test_arriving_text_is_not_copied(spark):
    """Of a batch, only parsed lines are written; raw text stays with quarantined lines."""
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    old = set(dataset.names_in(spark, f"{work_dir(spark)}/fresh-lines"))
    tail.append_lines(make_lines(spark, FILES), f"{work}/out", "tail", 0)
    assert set(dataset.names_in(spark, f"{work_dir(spark)}/fresh-lines")) == old
    staged = spark.read.parquet(f"{work}/out/staging")
    assert {r.line for r in staged.where("line is not null").collect()} == {'{"t":"x","msg":"Slow query"}', '{"msg":'}
