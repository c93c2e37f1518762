"""Per-line ingest rules on hand-written log lines (all lines are made up for the test)."""

from slowscope.operators import extract as X
from tests.helpers import by_key, lines_df

T0 = '"t":{"$date":"2024-03-05T10:11:12.345+00:00"}'


def slow(attr: str, msg: str = "Slow query", t: str = T0) -> str:
    return '{' + t + ',"s":"I","c":"COMMAND","ctx":"conn7","msg":"' + msg + '","attr":' + attr + '}'


def test_timestamp_forms(spark):
    rows = [
        slow('{"ns":"a.b"}', t='"t":{"$date":"2024-03-05T10:11:12.345+00:00"}'),
        slow('{"ns":"a.b"}', t='"t":{"$date":"2024-03-05T10:11:12Z"}'),
        slow('{"ns":"a.b"}', t='"t":{"$date":"2024-03-05T10:11:12.000+0530"}'),
        slow('{"ns":"a.b"}', t='"t":{"$date":"2024-03-05T10:11:12.5-08:00"}'),
        slow('{"ns":"a.b"}', t='"t":{"$date":"not a time"}'),
    ]
    got = by_key(X.extract_slow_queries(X.parse_lines(lines_df(spark, rows))))
    assert got[("/var/log/db/a.log", 1)]["timestamp"] == "2024-03-05T10:11:12.345000+00:00"
    assert got[("/var/log/db/a.log", 1)]["ts_epoch"] == 1709633472
    assert got[("/var/log/db/a.log", 2)]["timestamp"] == "2024-03-05T10:11:12+00:00"
    assert got[("/var/log/db/a.log", 3)]["timestamp"] == "2024-03-05T10:11:12+05:30"
    assert got[("/var/log/db/a.log", 3)]["ts_epoch"] == 1709633472 - 19800
    assert got[("/var/log/db/a.log", 4)]["timestamp"] == "2024-03-05T10:11:12.500000-08:00"
    assert got[("/var/log/db/a.log", 4)]["ts_epoch"] == 1709633472 + 8 * 3600
    assert got[("/var/log/db/a.log", 5)]["timestamp"] == "not a time"
    assert got[("/var/log/db/a.log", 5)]["ts_epoch"] == 0


def test_routing_first_match_and_rejections(spark):
    rows = [
        slow('{"ns":"a.b"}', msg="Slow query; connection ended"),
        '{' + T0 + ',"c":"NETWORK","msg":"Connection accepted","attr":{"remote":"10.0.0.1:5000"}}',
        '{' + T0 + ',"c":"ACCESS","msg":"Successfully authenticated","attr":{"user":"u1"}}',
        '{' + T0 + ',"c":"NETWORK","msg":"Successfully authenticated","attr":{"user":"u1"}}',
        '{' + T0 + ',"c":"ACCESS","msg":"Checking authorization","attr":{}}',
        '{"t":"2024-03-05","msg":"Slow query"}',
        '{' + T0 + ',"msg":"Slow query","attr":{"ns":"a.b"}',
        "   ",
        "plain text",
        '  {' + T0 + ',"msg":"slow QUERY","attr":{"ns":"x.y"}}',
        '{' + T0 + ',"msg":"Slow query","attr":{"ns":"a.b"}} trailing',
        "{'t':{'$date':'2024-03-05T10:11:12Z'},'msg':'Slow query'}",
    ]
    parsed = X.parse_lines(lines_df(spark, rows))
    kinds = {r["line_number"]: r["kind"] for r in parsed.collect()}
    assert kinds == {1: "slow", 2: "connection", 3: "auth", 4: "other", 5: "other", 6: "rejected", 7: "rejected", 10: "slow", 11: "rejected", 12: "rejected"}
    q = {r["line_number"]: r["reason"] for r in X.quarantine_bad_lines(parsed).collect()}
    assert q == {6: "no_time", 7: "bad_json", 11: "bad_json", 12: "bad_json"}


def test_slow_projection_rules(spark):
    rows = [
        slow('{"ns":"shop.sys.audit","command":{"find":"sys.audit","filter":{"b":1,"a":2}},"durationMillis":"15",'
             '"docsExamined":7,"nReturned":3,"docsReturned":9,"keysExamined":"x","planSummary":"IXSCAN { a: 1 }",'
             '"queryHash":"ABCDEF01","appName":"app1","connectionId":42}'),
        slow('{"db":"crm","collection":"people","commandBody":{"aggregate":"people","pipeline":[]},"nreturned":5,'
             '"docsReturned":4,"user":"bob"}'),
        slow('{"command":"just text"}'),
        slow('{"ns":"x.y","planSummary":null,"durationMillis":12.5}'),
    ]
    got = by_key(X.extract_slow_queries(X.parse_lines(lines_df(spark, rows))))
    r1 = got[("/var/log/db/a.log", 1)]
    assert (r1["database"], r1["collection"], r1["namespace"]) == ("shop", "audit", "shop.sys.audit")
    assert (r1["duration_ms"], r1["docs_examined"], r1["docs_returned"], r1["keys_examined"]) == (15, 7, 3, 0)
    assert r1["query_text"] == '{"find":"sys.audit","filter":{"b":1,"a":2}}'
    assert (r1["operation"], r1["query_hash"], r1["username"], r1["connection_id"]) == ("find", "ABCDEF01", "app1", "42")
    assert r1["plan_summary"] == "IXSCAN { a: 1 }"
    r2 = got[("/var/log/db/a.log", 2)]
    assert (r2["database"], r2["collection"], r2["namespace"]) == ("crm", "people", "crm.people")
    assert r2["docs_returned"] == 4  # lower-case nreturned is not read
    assert (r2["operation"], r2["username"], r2["connection_id"], r2["plan_summary"]) == ("aggregate", "bob", "conn7", "None")
    assert len(r2["query_hash"]) == 32
    r3 = got[("/var/log/db/a.log", 3)]
    assert (r3["database"], r3["collection"], r3["namespace"], r3["query_text"]) == ("unknown", "unknown", "unknown.unknown", "just text")
    r4 = got[("/var/log/db/a.log", 4)]
    assert (r4["plan_summary"], r4["duration_ms"], r4["query_text"]) == ("None", 0, "{}")


def test_operation_inference_order(spark):
    cases = {
        1: ('{"commandName":"explain","command":{"find":"c"}}', "explain"),
        2: ('{"command":{"delete":"c","find":"c"}}', "find"),
        3: ('{"command":{"commandName":"count","x":1}}', "count"),
        4: ('{"command":{"distinct":"c"}}', "distinct"),
        5: ('{"command":{"updates":[{"q":{}}],"x":1}}', "update"),
        6: ('{"command":{"q":{},"u":{},"z":1}}', "update"),
        7: ('{"command":{"$query":{"commandName":"mapReduce"},"a":1}}', "mapReduce"),
        8: ('{"planSummary":"COLLSCAN"}', "COLLSCAN"),
        9: ('{}', "unknown"),
        10: ('{"command":{"getMore":5,"collection":"c"}}', "getMore"),
    }
    rows = [slow(a) for a, _ in cases.values()]
    got = {r["line_number"]: r["operation"] for r in X.operation_of_command(X.parse_lines(lines_df(spark, rows))).collect()}
    assert got == {k: v for k, (_, v) in cases.items()}


def test_connection_addresses(spark):
    def conn(attr, msg="Connection accepted"):
        return '{' + T0 + ',"c":"NETWORK","ctx":"listener","msg":"' + msg + '","attr":' + attr + '}'

    rows = [
        conn('{"remote":"10.1.2.3:27017","connectionId":5,"connectionCount":"12","appName":"a","driver":{"name":"d"}}'),
        conn('{"client":"[2001:db8::1]:443","connectionCount":1.5}', msg="Connection ended"),
        conn('{"remoteAddr":"2001:db8::7"}'),
        conn('{"remote":"hostonly"}'),
        conn('{"remote":{"ip":"x"},"client":"1.1.1.1:1"}'),
        conn('{"remote_address":"[::1]"}'),
    ]
    got = {r["line_number"]: r for r in X.extract_connections(X.parse_lines(lines_df(spark, rows))).collect()}
    assert (got[1]["event"], got[1]["remote_address"], got[1]["remote_port"], got[1]["connection_count"]) == ("accepted", "10.1.2.3", 27017, 12)
    assert (got[1]["connection_id"], got[1]["app_name"], got[1]["driver"]) == ("5", "a", '{"name":"d"}')
    assert (got[2]["event"], got[2]["remote_address"], got[2]["remote_port"], got[2]["connection_count"]) == ("ended", "2001:db8::1", 443, None)
    assert (got[3]["remote_address"], got[3]["remote_port"], got[3]["connection_id"]) == ("2001:db8::7", None, "listener")
    assert (got[4]["remote_address"], got[4]["remote_port"]) == ("hostonly", None)
    assert (got[5]["remote_address"], got[5]["remote_port"]) == (None, None)
    assert (got[6]["remote_address"], got[6]["remote_port"]) == ("::1", None)


def test_authentication_users(spark):
    def auth(attr, msg="Successfully authenticated"):
        return '{' + T0 + ',"c":"ACCESS","ctx":"conn9","msg":"' + msg + '","attr":' + attr + '}'

    rows = [
        auth('{"user":{"user":"alice","db":"admin"},"mechanism":"SCRAM-SHA-256","remote":"10.0.0.2:1000"}'),
        auth('{"user":"bob","authenticationDatabase":"shop","mechanismName":"X509","error":"bad"}', msg="Authentication failed"),
        auth('{"principalName":"carol","db":"crm"}', msg="Authentication succeeded"),
        auth('{"user":{"name":"dave"},"principalDb":"x"}'),
    ]
    got = {r["line_number"]: r for r in X.extract_authentications(X.parse_lines(lines_df(spark, rows))).collect()}
    assert (got[1]["user"], got[1]["database"], got[1]["mechanism"], got[1]["result"]) == ("alice", "admin", "SCRAM-SHA-256", "success")
    assert (got[1]["remote_address"], got[1]["remote_port"], got[1]["connection_id"]) == ("10.0.0.2", 1000, "conn9")
    assert (got[2]["user"], got[2]["database"], got[2]["mechanism"], got[2]["result"], got[2]["error"]) == ("bob", "shop", "X509", "failure", "bad")
    assert (got[3]["user"], got[3]["database"], got[3]["result"]) == ("carol", "crm", "success")
    assert (got[4]["user"], got[4]["database"]) == ("dave", "x")


def test_bad_numbers_are_quarantined_but_ingested(spark):
    rows = [slow('{"ns":"a.b","durationMillis":"slow"}'), slow('{"ns":"a.b","docsExamined":"12"}')]
    parsed = X.parse_lines(lines_df(spark, rows))
    q = {r["line_number"]: r["reason"] for r in X.quarantine_bad_lines(parsed).collect()}
    assert q == {1: "bad_number"}
    got = {r["line_number"]: r for r in X.extract_slow_queries(parsed).collect()}
    assert got[1]["duration_ms"] == 0 and got[2]["docs_examined"] == 12


def test_repeated_deliveries_count_once(spark):
    line = slow('{"ns":"a.b"}')
    df = lines_df(spark, [("/l/a.log", 1, line), ("/l/a.log", 1, line), ("/l/a.log", 2, line)])
    assert X.extract_slow_queries(X.parse_lines(df)).count() == 2


def test_log_file_names(spark):
    names = {
        "/x/a.log": True, "/x/a.LOG": True, "/x/a.log.1": True, "/x/a.json": True, "/x/a_rotated.log": True,
        "/x/a.log.2024-03-05T00-00-00": True, "/x/a.logs": True, "/x/a.txt": True,
        "/x/a.bson": False, "/x/a.csv": False, "/x/a.interim": False, "/x/a.md": False, "/x/catalog": False,
        "/x.log/data.bin": False,
    }
    df = lines_df(spark, [(n, 1, "{}") for n in names])
    got = {r["file_name"]: r["is_log"] for r in X.select_log_files(df).collect()}
    assert got == names


def test_assign_file_ids(spark):
    from slowscope.schemas import SOURCE_FILES
    import datetime as dt

    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    existing = spark.createDataFrame([(3, "/l/b.log", t), (7, "/l/known.log", t), (5, "/l/known.log", t)], SOURCE_FILES)
    lines = lines_df(spark, [("/l/known.log", 1, "{}"), ("/l/z.log", 1, "{}"), ("/l/a.log", 1, "{}"), ("/l/x.csv", 1, "{}")])
    got = sorted((r["file_id"], r["file_path"], r["is_new"]) for r in X.assign_file_ids(lines, existing).collect())
    assert got == [(3, "/l/b.log", False), (5, "/l/known.log", False), (7, "/l/known.log", False), (8, "/l/a.log", True), (9, "/l/z.log", True)]
    fmap = {r["file_path"]: r["file_id"] for r in X.extended_file_map(lines, existing).collect()}
    assert fmap["/l/known.log"] == 5


def test_lines_are_filtered_before_they_are_parsed(spark, sf001):
    from slowscope.plans import jobs
    from slowscope.sources import tables

    plan = jobs.extract_slow_queries(spark, sf001)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    parse, text = (next(i for i, step in enumerate(plan) if part in step) for part in ("from_json", "Contains(lower(line"))
    assert parse < text
    whole = X.parse_lines(tables.log_lines(spark, sf001))
    for kind, job, extract in (("slow", jobs.operation_of_command, X.operation_of_command), ("auth", jobs.extract_authentications, X.extract_authentications)):
        assert sorted(map(str, job(spark, sf001).collect())) == sorted(map(str, extract(whole).collect())), kind
    # The log line is made up for the test: its message is written with an escape.
    escaped = '{"t":{"$date":"2024-03-05T10:00:00Z"},"msg":"\\u0053low query","attr":{"ns":"a.b"}}'
    assert X.extract_slow_queries(X.parse_lines(X.lines_that_may_be(lines_df(spark, [escaped, "{}"]), "slow"))).count() == 1
