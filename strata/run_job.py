"""Run one registry job by id.

    python -m strata.run_job --tables /data/tables --state /data/state JOB_ID \
        [--sql "SELECT ..."] [--output PATH] [--log PATH] [--bad PATH] [--input PATH]

``--tables`` holds one ``<name>.parquet`` per table, including ``job_registry``.
What happens depends on the job's kind (see ``strata.plans.registry.dispatch``):

* read: runs the stored SQL (or ``--sql``) and, with ``--output``, writes the
  comma-joined lines as the next version under that folder (the newest complete
  version is the current export; nothing is deleted);
* refresh (a W job with ``INSERT ... SELECT``): appends only the inserted rows to
  ``<state>/<table>/appended`` as a batch and reports the number of rows inserted;
* statement (``DELETE``, ``UPDATE`` or ``MERGE``): writes the table's new state as
  the next version under ``<state>/<table>/versions``;
* load (a W job with positional ``VALUES`` binds): loads the CSV files at
  ``--input`` with the register's checks, appends accepted rows to
  ``<state>/<table>/appended``, and writes the bad-record file and load log when
  asked.

With ``--state`` every job sees the tables as earlier jobs left them. Each run adds its
rows; to resume a stopped run, before any other job changes the table, give its ``--run-id``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from strata.plans import loads, registry
from strata.sinks import batches, outputs
from strata.sources.files import read_record_texts
from strata.sources.tables import read_table

DEFAULT_TABLES = ("asset_register", "audit_lines", "watch_events", "upload_records", "report_records")

# Keys and limits of load targets, by table name; other tables take all records that fit their columns.
LOAD_TARGETS = {"asset_register": loads.ASSET_LOAD}


def run(spark: SparkSession, args: argparse.Namespace) -> str:
    registry_df = read_table(spark, args.tables, "job_registry")
    tables = {name: read_table(spark, args.tables, name) for name in (*DEFAULT_TABLES, *args.table)}
    if args.state:
        tables = {name: outputs.read_table_state(df, f"{args.state.rstrip('/')}/{name}") for name, df in tables.items()}
    job = registry.find_job(registry_df, args.job_id)
    sql = args.sql or job.query
    if job.kind == "read":
        result = registry.run_query(spark, sql, tables)
        if args.output:
            outputs.write_text(registry.export_lines(result), "line", args.output)
            return f"{job.id}: exported to {args.output}"
        return f"{job.id}: {result.count()} rows"
    if job.kind in ("refresh", "statement"):
        change = registry.run_statement(spark, sql, tables)
        root = f"{args.state.rstrip('/')}/{change.table}"
        if change.inserted is not None:
            inserted = change.inserted.persist()
            batches.write_batch(inserted, outputs.append_root(spark, root), args.run_id)
            count = inserted.count()
            inserted.unpersist()
            return f"{job.id}: {count} rows inserted into {change.table}"
        path = outputs.write_new_state(change.new_state, f"{root}/versions")
        return f"{job.id}: new state of {change.table} at {path}"
    if not args.input:
        raise registry.JobError(f"load job {job.id!r} needs --input")
    stmt = registry.load_statement(sql)
    table = registry.table_name(tables, stmt.table)
    base = LOAD_TARGETS.get(table) or loads.plain_spec(tables[table])
    records = read_record_texts(spark, args.input)
    _, checked = registry.run_load_job(registry_df, job.id, records, tables[table], base, sql)
    target = outputs.append_root(spark, f"{args.state.rstrip('/')}/{table}")
    batch = outputs.write_load_outputs(checked, base, target, args.bad, args.log, table, args.run_id)
    return f"{job.id}: load batch {batch} written"


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(description="Run a registry job by id.")
    parser.add_argument("job_id")
    parser.add_argument("--tables", required=True, help="folder of <table>.parquet")
    parser.add_argument("--state", default=None, help="folder for changed tables")
    parser.add_argument("--table", action="append", default=[], help="a further table that the SQL names (repeatable)")
    parser.add_argument("--sql", default=None, help="SQL that replaces the stored one")
    parser.add_argument("--output", default=None, help="export folder for read jobs")
    parser.add_argument("--log", default=None, help="load log path")
    parser.add_argument("--bad", default=None, help="bad-record file path")
    parser.add_argument("--input", default=None, help="CSV files for load jobs")
    parser.add_argument(
        "--run-id", type=int, default=outputs.new_run_id(), help="id of a stopped run to resume (default: a new run)"
    )
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName(f"job {args.job_id}").getOrCreate()
    try:
        print(f"run id {args.run_id}")
        print(run(spark, args))
    except registry.JobError as exc:
        print(f"error: {exc}", file=sys.stderr)
        return 2
    return 0


if __name__ == "__main__":
    sys.exit(main())
