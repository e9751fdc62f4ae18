"""Stored merges, the register's history over several jobs, and report files with many fields."""

from pathlib import Path

import pytest

from strata import jobs
from strata.plans import registry, reports
from strata.plans.versions import row_history
from strata.sources.files import read_report_records

MERGE = "MERGE INTO T USING s ON t.id = s.id WHEN MATCHED THEN UPDATE SET {sets} WHEN NOT MATCHED THEN INSERT (ID, a) VALUES (s.id, s.a)"


def tables(spark, staged):
    target = spark.createDataFrame([(1, "x", "keep"), (2, "y", None), (None, "z", "n")], "id int, a string, b string")
    return {"t": target, "s": spark.createDataFrame(staged, "id int, a string")}


def test_merge_updates_matches_and_adds_the_rest(spark):
    given = tables(spark, [(1, None), (3, "new, one"), (None, "no key")])
    sql = MERGE.format(sets="A = coalesce(s.a, concat(t.a, '!')), t.b = 'seen'")
    found = registry.run_statement(spark, sql, given).new_state
    assert set(map(tuple, found.collect())) == {
        (1, "x!", "seen"), (2, "y", None), (None, "z", "n"), (3, "new, one", None), (None, "no key", None),
    }


def test_merge_refuses_unknown_columns_and_double_matches(spark):
    with pytest.raises(registry.JobError, match="no column"):
        registry.run_statement(spark, MERGE.format(sets="c = s.a"), tables(spark, [(1, "p")]))
    with pytest.raises(registry.JobError, match="several rows"):
        registry.run_statement(spark, MERGE.format(sets="a = s.a"), tables(spark, [(1, "p"), (1, "q")]))


def test_row_history_keeps_runs_apart(spark):
    states = [[(1, None)], [(1, None), (2, "b")], [(2, "b")], [(1, None), (2, "c")]]
    versions = [spark.createDataFrame(rows, "id int, v string") for rows in states]
    found = set(map(tuple, row_history(versions, [None, "p", "q", "r"]).collect()))
    assert found == {(1, None, 0, 1, None), (1, None, 3, 3, "r"), (2, "b", 1, 2, "p"), (2, "c", 3, 3, "r")}


def test_history_starts_with_the_register_and_keeps_ids_unique(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    history = jobs.asset_register_history(spark, root).persist()
    columns = history.columns[:6]
    register = spark.read.parquet(f"{root}/asset_register.parquet").select(columns)
    assert history.where("first_version = 0").select(columns).exceptAll(register).isEmpty()
    assert register.exceptAll(history.where("first_version = 0").select(columns)).isEmpty()
    for version in range(6):
        held = history.where(f"{version} between first_version and last_version")
        assert held.count() == held.select("asset_id").distinct().count() > 0
    assert {r[0] for r in history.select("job_id").distinct().collect()} >= {None, "LOAD_ASSETS", "ASSET_REFRESH"}
    history.unpersist()


def test_report_files_keep_fields_behind_the_first(spark, scratch):
    wide = ",".join(["IPAddress-h1", '"a, ""b"""', *map(str, range(49))])
    folder = Path(scratch, "reports")
    folder.mkdir()
    folder.joinpath("r.csv").write_text(f'{wide}\nroot:ok\n,x\n"two\nlines",,"y\nz"\n')
    records = read_report_records(spark, str(folder))
    found = {r.record_no: (r.cell, r.more_fields) for r in records.collect()}
    assert found[1] == ("IPAddress-h1", ['a, "b"', *map(str, range(49))])
    assert found[2] == ("root:ok", [])
    assert found[3][1] == ["x"]
    assert found[4] == ("two\nlines", ["", "y\nz"])
    assert [r.field_count for r in reports.wide_header_check(records).collect()] == [51]
    assert reports.parse_reports(records).count() > 0
