"""Sinks and the job runner: overwrites never touch what a plan reads, versions
become current when complete, and reruns do not duplicate rows."""

import os
from decimal import Decimal

import pytest

from strata import run_job
from strata.plans import loads, registry
from strata.sinks import batches, outputs
from strata.sources.tables import ASSET_REGISTER, AUDIT_LINES, JOB_REGISTRY


def test_refuses_to_overwrite_its_input(spark, scratch):
    spark.createDataFrame([(1,)], "a int").write.parquet(f"{scratch}/t")
    df = spark.read.parquet(f"{scratch}/t")
    with pytest.raises(ValueError):
        outputs.write_text(df.selectExpr("cast(a as string) AS line"), "line", f"{scratch}")
    assert spark.read.parquet(f"{scratch}/t").count() == 1


def test_versions_become_current(spark, scratch):
    root = f"{scratch}/table"
    outputs.write_new_state(spark.createDataFrame([(1,)], "a int"), root)
    state = outputs.read_current(spark, root, "a int")
    outputs.write_new_state(state.unionByName(spark.createDataFrame([(2,)], "a int")), root)
    assert sorted(r.a for r in outputs.read_current(spark, root, "a int").collect()) == [1, 2]
    assert outputs.current_version_path(spark, root).endswith("v=2")


def test_load_outputs_rerun_does_not_duplicate(spark, scratch):
    records = spark.createDataFrame(
        [("f", 1, "1,h1,,,2.50,2020-01-01"), ("f", 2, "x,h2,,,,")], "file_name string, record_no bigint, record string"
    )
    register = spark.createDataFrame([], ASSET_REGISTER)
    checked = loads.check_records(records, loads.ASSET_LOAD, register.select("asset_id"))
    for _ in range(2):
        outputs.write_load_outputs(
            checked, loads.ASSET_LOAD, f"{scratch}/register", f"{scratch}/bad", f"{scratch}/log", "asset_register", batch=7
        )
    loaded = batches.read_batches(spark, f"{scratch}/register", loads.ASSET_SCHEMA).collect()
    assert [(r.asset_id, r.cost) for r in loaded] == [(1, Decimal("2.50"))]
    bad = spark.read.text(outputs.current_version_path(spark, f"{scratch}/bad")).collect()
    assert [r.value for r in bad] == ["table: asset_register", 'f,2,"x,h2,,,,",BAD_VALUE']
    log = [r.value for r in spark.read.text(outputs.current_version_path(spark, f"{scratch}/log")).collect()]
    assert log == ["table: asset_register", "loaded: 1", "rejected: 1", "f:2: BAD_VALUE"]


def _tables(spark, root):
    # A small registry, asset register and audit store made up for the test.
    os.makedirs(root, exist_ok=True)
    reg = [
        ("RPT", "R", "SELECT asset_id, hostname, cost FROM asset_register", None, None, None, None, None),
        ("Daily_REFRESH", "W", "INSERT INTO audit_lines (ip, line) SELECT ip, concat('IPAddress-', ip) FROM asset_register WHERE ip IS NOT NULL", None, None, None, None, None),
        ("PURGE", "D", "DELETE FROM asset_register WHERE commissioned < DATE '2017-01-01'", None, None, None, None, None),
        ("LOAD5", "W", "INSERT INTO asset_register (asset_id, hostname, ip, owner, cost) VALUES (:1, :2, :3, :4, :5)", None, None, None, None, None),
    ]
    spark.createDataFrame(reg, JOB_REGISTRY).write.parquet(f"{root}/job_registry.parquet")
    assets = [(1, "a", "10.0.0.1", None, Decimal("1.50"), None), (2, "b", None, "o", None, None)]
    import datetime as dt

    assets.append((3, "c", "10.0.0.3", None, None, dt.date(2016, 1, 1)))
    spark.createDataFrame(assets, ASSET_REGISTER).write.parquet(f"{root}/asset_register.parquet")
    spark.createDataFrame([("h", "x")], AUDIT_LINES).write.parquet(f"{root}/audit_lines.parquet")
    for name, schema in (
        ("watch_events", "user_id string"), ("upload_records", "file_name string"), ("report_records", "file_name string")
    ):
        spark.createDataFrame([], schema).write.parquet(f"{root}/{name}.parquet")


def test_job_runner_kinds(spark, scratch):
    tables, state = f"{scratch}/tables", f"{scratch}/state"
    _tables(spark, tables)
    base = ["--tables", tables, "--state", state]
    run_job.run(spark, run_job.parse_args(["RPT", *base, "--output", f"{scratch}/out"]))
    lines = sorted(r.value for r in spark.read.text(outputs.current_version_path(spark, f"{scratch}/out")).collect())
    assert lines == ["1,a,1.50", "2,b,", "3,c,"]
    message = run_job.run(spark, run_job.parse_args(["Daily_REFRESH", *base]))
    assert "2 rows inserted" in message
    for run_id in ("5", "5"):  # a new run adds its rows again, the same run resumed does not
        run_job.run(spark, run_job.parse_args(["Daily_REFRESH", *base, "--run-id", run_id]))
    assert batches.read_batches(spark, f"{state}/audit_lines/appended/after=0", "ip string, line string").count() == 4
    run_job.run(spark, run_job.parse_args(["PURGE", *base]))
    kept = outputs.read_current(spark, f"{state}/asset_register/versions", loads.ASSET_SCHEMA)
    assert sorted(r.asset_id for r in kept.collect()) == [1, 2]
    os.makedirs(f"{scratch}/upload")
    with open(f"{scratch}/upload/u.csv", "w") as handle:
        handle.write("7,g,,,1.00,ignored\n1,dup,,,\n8,h\n")
    run_job.run(spark, run_job.parse_args(["LOAD5", *base, "--input", f"{scratch}/upload", "--bad", f"{scratch}/bad", "--log", f"{scratch}/log"]))
    appended = f"{state}/asset_register/appended/after=1"
    loaded = batches.read_batches(spark, appended, loads.ASSET_SCHEMA).collect()
    assert [(r.asset_id, r.commissioned) for r in loaded] == [(7, None)]
    with open(f"{scratch}/upload/u.csv", "w") as handle:  # new content at the old path; id 7 is taken by now
        handle.write("7,again,,,\n9,i,,,\n")
    run_job.run(spark, run_job.parse_args(["LOAD5", *base, "--input", f"{scratch}/upload"]))
    loaded = batches.read_batches(spark, appended, loads.ASSET_SCHEMA).collect()
    assert sorted((r.asset_id, r.hostname) for r in loaded) == [(7, "g"), (9, "i")]
    fix = "UPDATE ASSET_REGISTER SET OWNER = coalesce(owner, 'none, yet') WHERE asset_id <> 2"
    run_job.run(spark, run_job.parse_args(["PURGE", *base, "--sql", fix]))
    kept = outputs.read_current(spark, f"{state}/asset_register/versions", loads.ASSET_SCHEMA)
    assert {r.asset_id: r.owner for r in kept.collect()} == {1: "none, yet", 2: "o", 7: "none, yet", 9: "none, yet"}
    with pytest.raises(registry.JobError):
        run_job.run(spark, run_job.parse_args(["PURGE", *base, "--sql", "UPDATE asset_register SET ownr = 'x'"]))
    with pytest.raises(registry.JobError):
        run_job.run(spark, run_job.parse_args(["NOPE", *base]))


def test_export_all_writes_one_folder_per_job(spark, scratch):
    reg = spark.createDataFrame(
        [("A", "R", "SELECT 1 AS x"), ("B", "R", "SELECT * FROM missing_table"), ("C", "X", "SELECT 1")],
        "id string, operation string, query string",
    )
    refused = registry.export_all_to(spark, reg, {}, f"{scratch}/exports")
    assert [r.value for r in spark.read.text(outputs.current_version_path(spark, f"{scratch}/exports/A")).collect()] == ["1"]
    assert {job for job, _ in refused} == {"B", "C"}


def test_report_loads_store_and_count(spark, scratch):
    from strata.plans import report_loads

    records = spark.createDataFrame(
        [("r.csv", 1, "orphan", []), ("r.csv", 2, "IPAddress-h1", []), ("r.csv", 3, "a:weak", []),
         ("r.csv", 4, "IPAddress-h1", []), ("r.csv", 5, "b:ok", [])],
        "file_name string, record_no bigint, cell string, more_fields array<string>",
    )
    figures = report_loads.append_load(records, f"{scratch}/appended", f"{scratch}/findings", batch=1)
    again = report_loads.append_load(records, f"{scratch}/appended", batch=1)
    assert figures["headers"] == again["headers"] == 2 and figures["distinct_keys"] == 1
    stored = batches.read_batches(spark, f"{scratch}/appended", "ip string, line string").collect()
    assert sorted((r.ip, r.line) for r in stored if r.ip) == [("h1", "a:weak"), ("h1", "b:ok")]
    assert len(stored) == 3

    target = spark.createDataFrame([("h1", "old"), ("h2", "keep")], "ip string, line string")
    result = report_loads.replace_load(target, records, f"{scratch}/state", f"{scratch}/orphans")
    state = outputs.read_current(spark, f"{scratch}/state", "ip string, line string")
    assert sorted((r.ip, r.line) for r in state.collect()) == [
        ("h1", "IPAddress-h1"), ("h1", "IPAddress-h1"), ("h1", "a:weak"), ("h1", "b:ok"), ("h2", "keep")
    ]
    orphans = spark.read.csv(outputs.current_version_path(spark, f"{scratch}/orphans")).collect()
    assert [r[3] for r in orphans] == ["orphan"] and result["rows"] == 5


def test_report_table_partitioned_by_year(spark, scratch):
    from strata.plans import watch
    from strata.sources.tables import WATCH_EVENTS

    events = spark.createDataFrame(
        [("u", 1, 1589550606, 10, None, None), ("u", 2, 1577750400, 5, None, None)], WATCH_EVENTS
    )
    path = outputs.write_new_state(watch.watch_time_report(events), f"{scratch}/report", ["year"])
    assert sorted(n for n in os.listdir(path) if not n.startswith(".")) == ["_SUCCESS", "year=2019", "year=2020"]
    back = spark.read.parquet(path).where("year = 2020").collect()
    assert [(r.user_id, r.months_json) for r in back] == [("u", '{"may":10}')]


def test_field_count_of_quoted_records(spark):
    from strata.functions.text import csv_field_count

    records = ['1,h"1,10.0.0.1,o"2,1.00,2020-01-01', '"a,b",c', 'a,"b ""x"", c","d"', '"' + "x," * 100_000 + '",b', "", ' "a,b",c']
    frame = spark.createDataFrame([(i, r) for i, r in enumerate(records)], "i int, r string").orderBy("i")
    assert [row[0] for row in frame.select(csv_field_count("r")).collect()] == [6, 2, 3, 2, 1, 3]
    assert frame.select(csv_field_count("r", spaces_before_quotes=True)).collect()[-1][0] == 2
