"""Small hand-built inputs with known answers, including the awkward rows."""

from collections import Counter
from decimal import Decimal

from strata.functions import fernet
from strata.plans import loads, registry, reports, watch
from strata.sources.tables import ASSET_REGISTER, WATCH_EVENTS

USER = "52627f47-f078-4168-a64d-b43b0278346f"
# The ten sample plays of the watch-time example: (episode, epoch seconds, duration).
SAMPLE_PLAYS = [
    (889090, 1594302606, 400), (100370, 1593697806, 30), (300540, 1593611406, 120),
    (800910, 1589550606, 3600), (687100, 1589809806, 1680), (108456, 1590933006, 420),
    (108756, 1591105806, 670), (300120, 1591624206, 1540), (891091, 1592056206, 1266),
    (900123, 1591710606, 1080),
]


def _events(spark, rows):
    return spark.createDataFrame(rows, WATCH_EVENTS)


def _sample(spark, extra=()):
    rows = [(USER, e, ts, d, "tv", None) for e, ts, d in SAMPLE_PLAYS]
    return _events(spark, rows + list(extra))


def test_monthly_sum_of_sample(spark):
    got = {(r.year, r.month): r.total for r in watch.monthly_sum(_sample(spark)).collect()}
    assert got == {(2020, 5): 5700, (2020, 6): 4556, (2020, 7): 550}


def test_report_json_of_sample(spark):
    rows = watch.watch_time_report(_sample(spark)).collect()
    assert [(r.user_id, r.year, r.months_json) for r in rows] == [
        (USER, 2020, '{"may":5700,"june":4556,"july":550}')
    ]
    nested = watch.nested_totals(_sample(spark)).collect()
    assert nested[0].totals_json == '{"2020":{"may":5700,"june":4556,"july":550}}'


def test_user_key_normalized_and_nulls(spark):
    extra = [
        ("  " + USER.upper() + " ", 1, 1589550606, None, "tv", None),  # same user, null duration
        (None, 2, 1589550606, 50, "tv", None),  # no user: ignored
        ("   ", 3, 1589550606, 50, "tv", None),  # empty user: ignored
        ("other", 4, 1577750400, 7, "tv", None),  # 2019-12-31 00:00 UTC: calendar year 2019
        ("other", 5, 1577836799, -2, "tv", None),  # 2019-12-31 23:59:59 UTC
    ]
    got = {
        (r.user_id, r.year, r.month): r.total
        for r in watch.monthly_sum(_sample(spark, extra)).collect()
    }
    assert got[(USER, 2020, 5)] == 5700
    assert got[("other", 2019, 12)] == 5
    assert len(got) == 4


def test_local_time_months_move_across_boundary(spark):
    # 2020-05-31 20:00 UTC is 2020-06-01 06:00 in Sydney (UTC+10 in winter).
    events = _events(spark, [("u", 1, 1590955200, 10, None, None)])
    row = watch.monthly_sum_local_time(events, "Australia/Sydney").collect()[0]
    assert (row.year, row.month) == (2020, 6)


def test_yearly_labels_and_text(spark):
    extra = [("second", 9, 1589550606, 5700, None, None)]  # equal May total collapses
    labels = watch.yearly_label_set(_sample(spark, extra)).collect()
    assert [list(r.labels) for r in labels] == [["Jul:550", "Jun:4556", "May:5700"]]
    text = watch.render_year_text(watch.yearly_label_set(_sample(spark))).collect()
    assert text[0].text == "{2020:{[Jul:550, Jun:4556, May:5700]}}"


def test_sessions_split_on_gap(spark):
    rows = [
        ("u", 1, 1000, 5, None, None),
        ("u", 2, 1000, 5, None, None),  # equal start never splits
        ("u", 3, 2800, 5, None, None),  # exactly 1800 later: same session
        ("u", 4, 4601, 5, None, None),  # 1801 later: new session
        ("v", 5, 4601, None, None, None),
    ]
    got = sorted(
        (r.user_id, r.plays, r.total)
        for r in watch.viewing_sessions(_events(spark, rows), bucket_seconds=600).collect()
    )
    assert got == [("u", 1, 5), ("u", 3, 15), ("v", 1, 0)]


# Sectioned report: field 0 of each record, in file order. Hosts, accounts and
# findings are made up for the test.
REPORT = [
    "orphan line",
    "IPAddress-192.0.2.1",
    "acct1:weak",
    "acct2:ok",
    "IPAddress-192.0.2.2\n/etc/passwd mode 644\n/etc/shadow mode 640",
    "acct3:weak",
    "IPAddress-192.0.2.3",
    "IPAddress-192.0.2.1",
    "acct2:ok",
    "IPAddress-web-01",
    "acct4:weak",
    "IPAddress-192.0.2.4\nscan timed out",
    "   ",
    "IPAddress",
    "after keyless header",
]


def _records(spark, cells, name="r1.csv", start=1, more=None):
    rows = [(name, start + i, c, (more or {}).get(i, [])) for i, c in enumerate(cells)]
    return spark.createDataFrame(rows, "file_name string, record_no bigint, cell string, more_fields array<string>")


def test_report_parse_fixture(spark):
    parsed = reports.parse_reports(_records(spark, REPORT), chunk_records=3)
    got = [(r.record_no, r.line_pos, r.ip, r.line, r.is_header) for r in parsed.orderBy("record_no", "line_pos").collect()]
    assert got == [
        (1, 0, None, "orphan line", False),
        (2, 0, "192.0.2.1", "IPAddress-192.0.2.1", True),
        (3, 0, "192.0.2.1", "acct1:weak", False),
        (4, 0, "192.0.2.1", "acct2:ok", False),
        (5, 0, "192.0.2.2", "IPAddress-192.0.2.2", True),
        (5, 1, "192.0.2.2", "/etc/passwd mode 644", False),
        (5, 2, "192.0.2.2", "/etc/shadow mode 640", False),
        (6, 0, "192.0.2.2", "acct3:weak", False),
        (7, 0, "192.0.2.3", "IPAddress-192.0.2.3", True),
        (8, 0, "192.0.2.1", "IPAddress-192.0.2.1", True),
        (9, 0, "192.0.2.1", "acct2:ok", False),
        (10, 0, "web", "IPAddress-web-01", True),
        (11, 0, "web", "acct4:weak", False),
        (12, 0, "192.0.2.4", "IPAddress-192.0.2.4\nscan timed out", True),
        (14, 0, None, "IPAddress", True),
        (15, 0, None, "after keyless header", False),
    ]


def test_keys_never_carry_across_files(spark):
    first = _records(spark, ["IPAddress-a", "x"], name="a.csv")
    second = _records(spark, ["body first", "IPAddress-b"], name="b.csv")
    parsed = reports.parse_reports(first.unionByName(second), chunk_records=1)
    got = {(r.file_name, r.line): r.ip for r in parsed.collect()}
    assert got[("b.csv", "body first")] is None
    assert got[("a.csv", "x")] == "a"


def test_report_replace_fixture(spark):
    target = spark.createDataFrame(
        [("192.0.2.1", "old1"), ("192.0.2.1", "old2"), ("192.0.2.3", "a"), ("192.0.2.3", "b"),
         ("192.0.2.3", "c"), ("192.0.2.9", "keep"), (None, "nokey")],
        "ip string, line string",
    )
    parsed = reports.parse_reports(_records(spark, REPORT[:12]))
    after = reports.report_replace(target, parsed)
    counts = Counter(r.ip for r in after.collect())
    assert counts == {"192.0.2.1": 5, "192.0.2.2": 4, "192.0.2.3": 1, "192.0.2.4": 1,
                      "web": 2, "192.0.2.9": 1, None: 1}
    again = reports.report_replace(after, parsed)
    assert Counter(tuple(r) for r in again.collect()) == Counter(tuple(r) for r in after.collect())


def test_long_lines_and_wide_headers(spark):
    cells = ["IPAddress-h1\n/etc/passwd " + "x" * 38, "IPAddress-h1\n/etc/passwd " + "x" * 39,
             "IPAddress-h2", "IPAddress-h3"]
    more = {2: ["f"] * 49, 3: ["f"] * 50}
    records = _records(spark, cells, more=more)
    long_lines = reports.long_line_check(reports.parse_reports(records)).collect()
    assert [(r.record_no, r.length) for r in long_lines] == [(2, 51)]
    wide = reports.wide_header_check(records).collect()
    assert [(r.record_no, r.ip, r.field_count) for r in wide] == [(4, "h3", 51)]


def test_resent_files_found_exactly(spark):
    full = _records(spark, ["IPAddress-a", "x", "y", "z"], name="full.csv")
    prefix = _records(spark, ["IPAddress-a", "x"], name="prefix.csv")
    copy = _records(spark, ["IPAddress-a", "x", "y", "z"], name="copy.csv")
    other = _records(spark, ["IPAddress-a", "q"], name="other.csv")
    records = full.unionByName(prefix).unionByName(copy).unionByName(other)
    got = {(r.file_name, r.copy_of) for r in reports.resent_files(records, chunk_records=2).collect()}
    assert got == {("prefix.csv", "full.csv"), ("prefix.csv", "copy.csv"),
                   ("full.csv", "copy.csv"), ("copy.csv", "full.csv")}


# Positional load with target (id long required unique, name <= 5 chars required, amount decimal).
LOAD_RECORDS = [
    "id,name,amount", "1,ab,1.50", '2,"c,d",2.00,extra', "3,ef", "4,gh,", "5,ij,1234.5",
    "5,kl,5.00", "1,mn,6.00", "9,op,7.00", "6,,8.00", "7,toolong,9.00",
]


def test_positional_load_fixture(spark):
    spec = loads.LoadSpec(
        schema="id bigint, name string, amount decimal(5,2)",
        key="id",
        required=("id", "name"),
        max_lengths={"name": 5},
    )
    records = spark.createDataFrame(
        [("f.csv", i + 1, r) for i, r in enumerate(LOAD_RECORDS)], "file_name string, record_no bigint, record string"
    )
    existing = spark.createDataFrame([(9,)], "id bigint")
    checked = loads.check_records(records, spec, existing)
    codes = {r.record_no: r.error_code for r in checked.collect()}
    assert codes == {
        1: "BAD_VALUE", 2: None, 3: None, 4: "SHORT_RECORD", 5: None, 6: "BAD_VALUE",
        7: None, 8: "DUPLICATE_KEY", 9: "DUPLICATE_KEY", 10: "NULL_VALUE", 11: "TOO_LONG",
    }
    accepted = {r.id: (r.name, r.amount) for r in loads.accepted_rows(checked, spec).collect()}
    assert accepted == {1: ("ab", Decimal("1.50")), 2: ("c,d", Decimal("2.00")), 4: ("gh", None),
                        5: ("kl", Decimal("5.00"))}
    log = [r.line for r in loads.load_log_lines(checked, "t").orderBy("section", "file_name", "record_no").collect()]
    assert log[:3] == ["table: t", "loaded: 4", "rejected: 7"] and len(log) == 10


def test_asset_conversions(spark):
    records = [
        "10, 12 ,,o, 1.005 , 2020-01-31 ",  # spaces around numbers and dates ignored
        "11,h,,o,12345678.00,2020-01-01",  # eight integer digits
        "12,h,,o,1.5,2021-02-29",  # no such date
        "13,h,,o,1e3,2020-01-01",  # not a plain decimal
        "x14,h,,o,1,2020-01-01",
        '15,"a ""quoted"" name",,,,',
    ]
    df = spark.createDataFrame([("f", i + 1, r) for i, r in enumerate(records)], "file_name string, record_no bigint, record string")
    empty = spark.createDataFrame([], "asset_id bigint")
    checked = {r.record_no: r for r in loads.check_records(df, loads.ASSET_LOAD, empty).collect()}
    assert checked[1].error_code is None and checked[1].cost == Decimal("1.01")
    assert checked[1].hostname == " 12 " and str(checked[1].commissioned) == "2020-01-31"
    assert [checked[i].error_code for i in (2, 3, 4, 5)] == ["BAD_VALUE"] * 4
    assert checked[6].error_code is None and checked[6].hostname == 'a "quoted" name'


def test_merge_into_overwrites_with_nulls(spark):
    target = spark.createDataFrame([(1, "a", "ip", "o", Decimal("1.00"), None), (2, "b", None, None, None, None)], ASSET_REGISTER)
    source = spark.createDataFrame([(1, "a2", None, None, None, None), (3, "c", None, None, None, None)], ASSET_REGISTER)
    got = {r.asset_id: (r.hostname, r.ip) for r in loads.merge_into(target, source, "asset_id").collect()}
    assert got == {1: ("a2", None), 2: ("b", None), 3: ("c", None)}


def test_export_lines_raw_and_quoted(spark):
    df = spark.createDataFrame([(1, "a,b", None), (2, " p ", "")], "i int, x string, y string")
    raw = [r.line for r in registry.export_lines(df).orderBy("line").collect()]
    assert raw == ["1,a,b,", "2, p ,"]
    from strata.functions.text import csv_record

    quoted = [r.q for r in df.select(csv_record("i", "x", "y").alias("q")).orderBy("q").collect()]
    assert quoted == ['1,"a,b",', "2, p ,"]


def test_export_lines_with_repeated_column_names(spark):
    df = spark.sql("SELECT 1 AS a, 'x' AS a, 'y' AS `b.c`")
    assert [r.line for r in registry.export_lines(df).collect()] == ["1,x,y"]


def test_saved_sql_leaves_the_views_of_the_session(spark):
    spark.range(3).createOrReplaceTempView("kept_view")
    tables = {"kept_view": spark.range(5), "passing_view": spark.range(7)}
    result = registry.run_query(spark, "SELECT (SELECT count(*) FROM kept_view) AS a, count(*) AS b FROM passing_view", tables)
    assert spark.table("kept_view").count() == 3
    assert not spark.catalog.tableExists("passing_view")
    assert tuple(result.first()) == (5, 7)
    spark.catalog.dropTempView("kept_view")


def test_statement_with_a_subquery_over_another_table(spark):
    tables = {"stored": spark.range(5), "gone": spark.range(2)}
    result = registry.run_statement(spark, "DELETE FROM stored WHERE id IN (SELECT id FROM gone)", tables)
    assert sorted(r.id for r in result.new_state.collect()) == [2, 3, 4]


# The published Fernet specification test vector (not a credential).
SPEC_KEY = "cw_0x689RpI-jtRR7oE8h_eQsKImvJapLeSbXpwF4e4="
SPEC_TOKEN = (
    "gAAAAAAdwJ6wAAECAwQFBgcICQoLDA0ODy021cpGVWKZ_eEwCGM4BLLF_5CV9dOPmrhuVUPgJobwOz7Jcbm"
    "rR64jVmpU4IwqDA=="
)


def _flip(token, index):
    import base64

    raw = bytearray(base64.urlsafe_b64decode(token))
    raw[index] ^= 1
    return base64.urlsafe_b64encode(bytes(raw)).decode()


def test_fernet_spec_vector_and_damage(spark):
    other_key = "AAECAwQFBgcICQoLDA0ODxAREhMUFRYXGBkaGxwdHh8="  # bytes 0..31, made up for the test
    tokens = spark.createDataFrame(
        [
            (1, SPEC_TOKEN),
            (2, _flip(SPEC_TOKEN, 40)),  # ciphertext byte changed
            (3, "gQ" + SPEC_TOKEN[2:]),  # first byte 0x81 (hmac then also fails)
            (4, SPEC_TOKEN[:40]),  # truncated
            (5, SPEC_TOKEN.replace("A", "*", 1)),  # not base64
            (6, None),
        ],
        "id long, token string",
    )
    ring = fernet.keyring(spark, {"spec": SPEC_KEY, "other": other_key})
    got = {r.id: (r.plaintext, r.reason) for r in fernet.verify(tokens, "token", ring, "spec").collect()}
    assert got[1] == ("hello", "valid")
    assert got[2] == (None, "bad_signature")
    assert got[3] == (None, "bad_version")
    assert got[4] == (None, "malformed")
    assert got[5] == (None, "malformed")
    assert got[6] == (None, "null_token")
    wrong = fernet.decrypt_column(tokens.where("id = 1"), "token", ring, "other").collect()
    assert wrong[0].is_valid is False and wrong[0].plaintext is None


def test_key_absent_from_plan(spark):
    import base64
    import io
    from contextlib import redirect_stdout

    ring = fernet.keyring(spark, {"spec": SPEC_KEY})
    tokens = spark.createDataFrame([(1, SPEC_TOKEN)], "id long, token string")
    buf = io.StringIO()
    with redirect_stdout(buf):
        fernet.decrypt_column(tokens, "token", ring, "spec").explain("extended")
    plan = buf.getvalue().lower()
    raw = base64.urlsafe_b64decode(SPEC_KEY)
    assert SPEC_KEY.lower() not in plan
    assert raw[16:].hex() not in plan and raw[:16].hex() not in plan


def test_registry_dispatch_and_lookup(spark):
    reg = spark.createDataFrame(
        [
            ("A", "R", "SELECT 1 AS x"), ("A", "R", "SELECT 2 AS x"), ("Daily_REFRESH", "W", "INSERT INTO t SELECT 1"),
            ("refresh_report", "R", "SELECT 3 AS x"), ("L", "W", "INSERT INTO t (a) VALUES (:1)"),
            ("low", "r", "SELECT 1"), ("E", "R", None), ("D1", "D", "DELETE FROM t WHERE a = 1"),
        ],
        "id string, operation string, query string",
    )
    kinds = {(r.id, r.kind, r.error) for r in registry.dispatch(reg).collect()}
    assert ("A", "error", "duplicate_id") in kinds
    assert ("Daily_REFRESH", "refresh", None) in kinds
    assert ("refresh_report", "read", None) in kinds
    assert ("L", "load", None) in kinds
    assert ("low", "error", "unknown_operation") in kinds
    assert ("E", "error", "missing_query") in kinds
    assert ("D1", "statement", None) in kinds
    import pytest

    for bad in ("A", "missing", "E"):
        with pytest.raises(registry.JobError):
            registry.find_job(reg, bad)
    t = spark.createDataFrame([(1,), (2,), (None,)], "a int")
    state = registry.run_job(spark, reg, "D1", {"t": t}).new_state
    assert sorted(r.a for r in state.collect() if r.a is not None) == [2]
    assert state.count() == 2


def test_update_sees_old_row(spark):
    t = spark.createDataFrame([(1, 10), (2, 20)], "a int, b int")
    out = registry.run_statement(spark, "UPDATE t SET a = b, b = a WHERE a = 1", {"t": t}).new_state
    assert sorted(tuple(r) for r in out.collect()) == [(2, 20), (10, 1)]


def test_top_n_plan_limits_before_shuffle(spark):
    events = _sample(spark)
    plan = watch.top_episodes_by_month(events)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filters_reach_parquet_scan(spark, data_dir):
    from strata.sources.tables import read_table

    df = watch.monthly_sum(read_table(spark, f"{data_dir}/sf0.001", "watch_events"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<user_id:string,ts:bigint,duration:bigint>" in plan


def test_replace_by_key_generic(spark):
    target = spark.createDataFrame(
        [("a", 1, "old"), ("a", 2, "old"), ("b", 1, "keep"), (None, 1, "nokey")], "k string, n int, v string"
    )
    batch = spark.createDataFrame([("a", 1, "new"), (None, 1, "orphan")], "k string, n int, v string")
    once = loads.replace_by_key(target, batch, ["k"])
    assert Counter(tuple(r) for r in once.collect()) == Counter(
        [("a", 1, "new"), ("b", 1, "keep"), (None, 1, "nokey"), (None, 1, "orphan")]
    )
    by_two = loads.replace_by_key(target, batch.where("k IS NOT NULL"), ["k", "n"])
    assert sorted(tuple(r) for r in by_two.collect() if r.k == "a") == [("a", 1, "new"), ("a", 2, "old")]
