"""CSV record files: line breaks in records, equal file names in different folders, and loads into any table."""

from __future__ import annotations

from collections import Counter

from strata import run_job
from strata.functions.text import csv_record
from strata.plans import registry, reports
from strata.sinks import batches, outputs
from strata.sources.files import read_record_texts, read_report_records


def test_backup_of_odd_texts_loads_into_a_plain_table(spark, scratch):
    rows = [("h1", "a,b"), ("h1", "a,b"), (None, 'say "x"'), ("", " two\nlines \r\n"), ("h,2", "é"), ('"', "\n"), ("h3", "'"), ("h4", ""), ("h5", "\\")]
    table = spark.createDataFrame(rows, "ip string, line string")
    table.repartition(3).select(csv_record("ip", "line")).write.text(f"{scratch}/backup")
    jobs = spark.createDataFrame([("L", "W", "INSERT INTO other (a) VALUES (:1)")], "id string, operation string, query string")
    sql = "INSERT INTO lines (ip, line) VALUES (:1, :2)"
    _, checked = registry.run_load_job(jobs, "L", read_record_texts(spark, f"{scratch}/backup"), table.limit(0), sql_override=sql)
    assert checked.where("error_code IS NOT NULL").count() == 0
    assert Counter((r.ip, r.line) for r in checked.collect()) == Counter((ip or None, line or None) for ip, line in rows)


def test_equal_file_names_in_two_folders_stay_apart(spark, tmp_path):
    for folder, text in (("a", "IPAddress-h1\nx:weak\n"), ("b", "IPAddress-h2\ny:weak\n")):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "r.csv").write_text(text)
    records = read_report_records(spark, f"{tmp_path}/*/")
    assert {(r.file_name, r.record_no) for r in records.collect()} == {(f"{f}/r.csv", n) for f in "ab" for n in (1, 2)}
    lines = {(r.ip, r.line) for r in reports.parse_reports(records).collect()}
    assert {("h1", "x:weak"), ("h2", "y:weak")} <= lines


def test_job_runner_loads_any_table(spark, scratch, tmp_path):
    spark.createDataFrame([("L", "W", "INSERT INTO notes (id, note) VALUES (:1, :2)")], "id string, operation string, query string").write.parquet(
        f"{scratch}/t/job_registry.parquet"
    )
    spark.createDataFrame([(1, "old")], "id int, note string").write.parquet(f"{scratch}/t/notes.parquet")
    for name in run_job.DEFAULT_TABLES:
        spark.createDataFrame([], "x string").write.parquet(f"{scratch}/t/{name}.parquet")
    (tmp_path / "up.csv").write_text('2,"two\nlines"\nx,bad\n1,again\n')
    args = ["L", "--tables", f"{scratch}/t", "--state", f"{scratch}/s", "--table", "notes", "--input", f"{tmp_path}/up.csv", "--bad", f"{scratch}/bad"]
    run_job.run(spark, run_job.parse_args(args))
    loaded = batches.read_batches(spark, outputs.append_root(spark, f"{scratch}/s/notes"), "id int, note string").collect()
    assert {(r.id, r.note) for r in loaded} == {(2, "two\nlines"), (1, "again")}
    bad = spark.read.text(outputs.current_version_path(spark, f"{scratch}/bad")).collect()
    assert [r.value for r in bad] == ["table: notes", 'up.csv,2,"x,bad",BAD_VALUE']
