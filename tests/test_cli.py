"""The command line lists report runners and runs one into a folder."""

import os
import tempfile

from slowscope.__main__ import _runners, main
from tests.sqlcheck import data_dir


def test_list_and_report(spark, capsys):
    names = _runners()
    assert {"namespace_summary", "ingest_server_logs", "index_suggestions"} <= set(names)
    assert main(["list"]) == 0
    assert "analyze_slow_query_patterns" in capsys.readouterr().out
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "report")
    assert main(["report", "namespace_summary", data_dir("sf0.01"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 43
    assert main(["report", "no_such_report", data_dir("sf0.01")]) == 2
