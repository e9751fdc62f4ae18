"""Streaming jobs: files are taken once, restarts resume from the checkpoint, and the
final state equals the batch job over the same input."""

import os
from collections import Counter

from strata.plans import watch
from strata.sources.tables import ASSET_REGISTER, WATCH_EVENTS
from strata.streaming import file_loads, watch_totals


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def _events(spark, rows):
    return spark.createDataFrame(rows, WATCH_EVENTS)


def test_watch_totals_resume_after_restart(spark, scratch):
    import datetime as dt

    t0 = dt.datetime(2020, 5, 1, tzinfo=dt.timezone.utc)
    first = [("A", 1, 1588291200, 10, "tv", t0), ("a ", 2, 1588291300, None, "tv", t0)]
    second = [
        ("a", 3, 1588291400, 5, "tv", t0),
        ("b", 4, 1580515200, 7, "tv", t0),  # a late row for January still counts
        ("a", 3, 1588291400, 5, "tv", t0),  # a repeated row counts again
    ]
    landing, work = f"{scratch}/landing", f"{scratch}/work"
    _events(spark, first).coalesce(1).write.parquet(f"{landing}/part1")

    def run():
        watch_totals.run_monthly_totals(spark, landing + "/*", f"{work}/ck", f"{work}/totals")

    run()
    _events(spark, second).coalesce(1).write.parquet(f"{landing}/part2")
    run()
    run()  # nothing new: no change
    got = watch_totals.read_monthly_totals(spark, f"{work}/totals")
    expected = watch.monthly_sum(_events(spark, first + second))
    assert _bag(got.select("user_id", "year", "month", "total")) == _bag(expected)


def test_late_cutoff_side_output(spark, scratch):
    import datetime as dt

    start = 1588291200
    arrive = dt.datetime.fromtimestamp(start, dt.timezone.utc)
    rows = [
        ("a", 1, start, 10, "tv", arrive + dt.timedelta(seconds=259200)),  # exactly three days: kept
        ("a", 2, start, 20, "tv", arrive + dt.timedelta(seconds=259201)),  # too late
    ]
    landing, work = f"{scratch}/landing", f"{scratch}/work"
    _events(spark, rows).write.parquet(landing)
    watch_totals.run_monthly_totals(
        spark, landing, f"{work}/ck", f"{work}/totals", f"{work}/late", late_after_seconds=259200
    )
    totals = watch_totals.read_monthly_totals(spark, f"{work}/totals").collect()
    assert [(r.user_id, r.total) for r in totals] == [("a", 10)]
    assert [r.episode_id for r in watch_totals.read_too_late(spark, f"{work}/late").collect()] == [2]


def _write(path, name, text, mtime):
    os.makedirs(path, exist_ok=True)
    with open(f"{path}/{name}", "w", newline="") as handle:
        handle.write(text)
    os.utime(f"{path}/{name}", (mtime, mtime))


# The report and upload files below are made up for the tests.


def test_report_append_each_file_once(spark, scratch):
    landing, work = f"{scratch}/landing", f"{scratch}/work"
    target = spark.createDataFrame([("h0", "stored")], "ip string, line string")
    _write(landing, "r1.csv", 'IPAddress-h1\nacct:weak\n"IPAddress-h2\n/etc/passwd x"\n', 1_600_000_000)
    file_loads.run_report_append(spark, landing, f"{work}/ck", f"{work}/appended")
    _write(landing, "r2.csv", "body before header\nIPAddress-h1\nacct2:ok\n", 1_600_000_100)
    file_loads.run_report_append(spark, landing, f"{work}/ck", f"{work}/appended")
    got = _bag(file_loads.read_appended(spark, target, f"{work}/appended"))
    assert got == Counter({("h0", "stored"): 1, ("h1", "acct:weak"): 1, ("h2", "/etc/passwd x"): 1,
                           (None, "body before header"): 1, ("h1", "acct2:ok"): 1})


def test_report_replace_applies_files_in_order(spark, scratch):
    landing, work = f"{scratch}/landing", f"{scratch}/work"
    base = spark.createDataFrame([("h1", "old"), ("h9", "keep"), (None, "nokey")], "ip string, line string")
    _write(landing, "a.csv", "IPAddress-h1\nfirst\nIPAddress-h2\nx\n", 1_600_000_000)
    _write(landing, "b.csv", "IPAddress-h1\nsecond\n", 1_600_000_100)
    file_loads.run_report_replace(spark, landing, f"{work}/ck", base, f"{work}/states", f"{work}/orphans")
    got = _bag(file_loads.read_replaced(spark, base, f"{work}/states"))
    assert got == Counter({("h1", "IPAddress-h1"): 1, ("h1", "second"): 1, ("h2", "IPAddress-h2"): 1,
                           ("h2", "x"): 1, ("h9", "keep"): 1, (None, "nokey"): 1})
    file_loads.run_report_replace(spark, landing, f"{work}/ck", base, f"{work}/states", f"{work}/orphans")
    assert _bag(file_loads.read_replaced(spark, base, f"{work}/states")) == got
    assert file_loads.read_orphans(spark, f"{work}/orphans").count() == 0


def test_asset_stream_duplicates_across_files(spark, scratch):
    landing, work = f"{scratch}/landing", f"{scratch}/work"
    register = spark.createDataFrame([(9, "h9", None, None, None, None)], ASSET_REGISTER)
    _write(landing, "u1.csv", "1,h1,,,1.00,2020-01-01\n9,dup,,,,\n", 1_600_000_000)
    _write(landing, "u2.csv", "1,again,,,,\n2,h2,,,,\n3,short\n", 1_600_000_100)
    file_loads.run_asset_load(spark, landing, f"{work}/ck", register, f"{work}/out")
    loaded = {r.asset_id: r.hostname for r in file_loads.read_loaded(spark, f"{work}/out").collect()}
    assert loaded == {1: "h1", 2: "h2"}
    rejects = {(r.file_name, r.record_no): r.error_code for r in file_loads.read_record_rejects(spark, f"{work}/out").collect()}
    assert rejects == {("u1.csv", 2): "DUPLICATE_KEY", ("u2.csv", 1): "DUPLICATE_KEY", ("u2.csv", 3): "SHORT_RECORD"}
    file_loads.run_asset_load(spark, landing, f"{work}/ck", register, f"{work}/out")
    assert file_loads.read_loaded(spark, f"{work}/out").count() == 2
    log = [r.line for r in file_loads.read_load_log(spark, f"{work}/out").collect()]
    assert log[:3] == ["table: asset_register", "loaded: 2", "rejected: 3"] and len(log) == 6


def test_report_replace_one_file_per_batch_with_buckets(spark, scratch):
    from strata.plans import reports

    landing, work = f"{scratch}/landing", f"{scratch}/work"
    base = spark.createDataFrame(
        [(f"h{i}", f"old{i}") for i in range(12)] + [(None, "nokey")], "ip string, line string"
    )
    files = {
        "a.csv": "IPAddress-h1\nx1\nIPAddress-h2\nx2\n",
        "b.csv": "IPAddress-h1\ny1\nIPAddress-h7\ny7\n",
        "c.csv": "orphan\nIPAddress-h7\nz7\nIPAddress-h11\n",
    }
    for i, (name, text) in enumerate(sorted(files.items())):
        _write(landing, name, text, 1_600_000_000 + 100 * i)
    file_loads.run_report_replace(
        spark, landing, f"{work}/ck", base, f"{work}/states", f"{work}/orphans",
        max_files_per_trigger=1, buckets=4,
    )
    got = _bag(file_loads.read_replaced(spark, base, f"{work}/states", buckets=4))
    records = spark.createDataFrame(
        [(name, i + 1, cell, []) for name, text in files.items() for i, cell in enumerate(text.splitlines())],
        "file_name string, record_no bigint, cell string, more_fields array<string>",
    )
    expected = _bag(reports.report_replace_in_file_order(base, reports.parse_reports(records)))
    assert got == expected
    assert file_loads.read_orphans(spark, f"{work}/orphans").count() == 1


def test_report_replace_compacted_store_reads_the_same(spark, scratch):
    from strata.sinks import batches

    base = spark.createDataFrame(
        [(f"h{i}", f"old{i}") for i in range(12)] + [(None, "nokey")], "ip string, line string"
    )
    files = {
        "a.csv": "IPAddress-h1\nx1\nIPAddress-h2\nx2\n",
        "b.csv": "IPAddress-h1\ny1\nIPAddress-h7\ny7\n",
        "c.csv": "IPAddress-h7\nz7\nIPAddress-h11\n",
    }
    results = {}
    for every in (None, 1, 2):
        landing, work = f"{scratch}/landing{every}", f"{scratch}/work{every}"
        for i, (name, text) in enumerate(sorted(files.items())):
            _write(landing, name, text, 1_600_000_000 + 100 * i)
        file_loads.run_report_replace(
            spark, landing, f"{work}/ck", base, f"{work}/states", f"{work}/orphans",
            max_files_per_trigger=1, buckets=4, compact_every=every,
        )
        results[every] = _bag(file_loads.read_replaced(spark, base, f"{work}/states", buckets=4))
        snapshots = [n for n, _ in batches.committed_batches(spark, f"{work}/states/snapshots")]
        assert snapshots == {None: [], 1: [1, 2, 3], 2: [2]}[every]
    assert results[1] == results[None] and results[2] == results[None]
    assert results[None][("h1", "y1")] == 1 and ("h1", "x1") not in results[None]
