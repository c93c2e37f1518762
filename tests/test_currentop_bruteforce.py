"""currentOp reports on the sample snapshots, against a plain-Python reading of the same documents."""

import json
import re
from collections import Counter

import pandas as pd

from slowscope.plans import reports as R
from tests.sqlcheck import data_dir


def python_ops(body: str):
    text = body.strip()
    text = re.sub(r"^db\.currentOp\(\)\s*", "", text)
    text = re.sub(r'Number(?:Long|Int)\(\s*"?(-?[0-9]+)"?\s*\)', r"\1", text)
    text = re.sub(r'ISODate\(\s*("[^"]*")\s*\)', r"\1", text).strip()
    text = re.sub(r'^"?inprog"?\s*:\s*', "", text)
    try:
        doc = json.loads(text)
    except ValueError:
        return None
    entries = doc.get("inprog") if isinstance(doc, dict) else doc
    if not isinstance(entries, list):
        return None
    return [e for e in entries if isinstance(e, dict)]


def duration(op):
    for key, scale in (("microsecs_running", 1e6), ("secs_running", 1)):
        v = op.get(key)
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return v / scale
    return 0.0


def test_counts_durations_hotspots_clients(spark):
    d = data_dir("sf0.01")
    snaps = pd.read_parquet(f"{d}/currentop_snapshots.parquet")
    want_counts, want_hot, want_clients, want_dur = Counter(), Counter(), Counter(), {}
    for sid, body in zip(snaps["snapshot_id"], snaps["body"]):
        ops = python_ops(body)
        if ops is None:
            continue
        timed = [duration(o) for o in ops if duration(o) > 0]
        want_dur[sid] = (len(ops), len(timed), round(max(timed), 6) if timed else 0.0)
        for o in ops:
            want_counts[(sid, "op_type", o.get("op", "unknown"))] += 1
            ns = o.get("ns") or ""
            if "." in ns:
                want_hot[(sid, "database", ns.split(".", 1)[0])] += 1
                want_hot[(sid, "namespace", ns)] += 1
            if "client" in o and o["client"] != "unknown":
                want_clients[(sid, o["client"])] += 1
    got_counts = {(r["snapshot_id"], r["dimension"], r["value"]): r["ops"] for r in R.currentop_counts(spark, d).collect()}
    assert {k: v for k, v in got_counts.items() if k[1] == "op_type"} == dict(want_counts)
    got_hot = {(r["snapshot_id"], r["level"], r["name"]): r["ops"] for r in R.currentop_hotspots(spark, d).collect()}
    assert got_hot == dict(want_hot)
    got_clients = {(r["snapshot_id"], r["client"]): r["ops"] for r in R.ops_per_client(spark, d).collect()}
    assert got_clients == dict(want_clients)
    got_dur = {r["snapshot_id"]: (r["total_operations"], r["timed_operations"], round(r["max_duration_s"], 6)) for r in R.currentop_durations(spark, d).collect()}
    assert got_dur == want_dur
