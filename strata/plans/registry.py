"""Saved jobs from a registry table: classify them, look one up, and run it.

A registry row holds a job id, an operation code and SQL text. ``R`` jobs read
(their SQL is a query), ``W`` jobs write (an ``INSERT``: with a ``SELECT`` it is a
refresh, with positional ``VALUES`` binds it is a CSV load), ``D`` jobs run a
statement (``DELETE``, ``UPDATE`` or ``MERGE``). Statements become DataFrame changes that
return the table's new state; the stored SQL runs on Spark over the tables the
caller registers as views.

Only the looked-up registry row reaches the driver.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import plain_line
from strata.plans import loads

OPERATIONS = ("R", "W", "D")


class JobError(RuntimeError):
    """A registry job cannot be run as asked."""


def dispatch(registry: DataFrame) -> DataFrame:
    """Classify every job as the runner dispatches it: kind and refusal reason.

    kind: read (R), statement (D), refresh (W whose id contains "refresh" in any
    case), load (other W), error when the job must be refused. error, first that
    applies: duplicate_id, unknown_operation, missing_query. Ids and operations
    compare exactly.
    """
    counts = registry.groupBy("id").agg(F.count(F.lit(1)).alias("_copies"))
    op = F.col("operation")
    error = (
        F.when(F.col("_copies") > 1, "duplicate_id")
        .when(~op.isin(*OPERATIONS) | op.isNull(), "unknown_operation")
        .when(F.col("query").isNull(), "missing_query")
    )
    kind = (
        F.when(error.isNotNull(), "error")
        .when(op == "R", "read")
        .when(op == "D", "statement")
        .when(F.lower("id").contains("refresh"), "refresh")
        .otherwise("load")
    )
    return registry.join(counts, "id").select(
        "id", "operation", kind.alias("kind"), error.alias("error"), "query"
    )


@dataclass(frozen=True)
class Job:
    id: str
    operation: str
    kind: str
    query: str


def find_job(registry: DataFrame, job_id: str, kind: str | None = None) -> Job:
    """The registry job with exactly this id; raises JobError for an unknown,
    duplicated or refused id, or one of another kind."""
    rows = dispatch(registry).where(F.col("id") == F.lit(job_id)).limit(2).collect()
    if not rows:
        raise JobError(f"unknown job id {job_id!r}")
    if len(rows) > 1 or rows[0]["error"] == "duplicate_id":
        raise JobError(f"job id {job_id!r} occurs more than once in the registry")
    row = rows[0]
    if row["error"] is not None:
        raise JobError(f"job {job_id!r} is refused: {row['error']}")
    if kind is not None and row["kind"] != kind:
        raise JobError(f"job {job_id!r} is a {row['kind']} job, not {kind}")
    return Job(row["id"], row["operation"], row["kind"], row["query"])


@contextmanager
def registered(tables: Mapping[str, DataFrame]) -> Iterator[None]:
    """Expose DataFrames as temporary views under the names saved SQL uses; the session's own views return afterwards."""
    before = {}
    for name, df in tables.items():
        catalog = df.sparkSession.catalog
        if catalog.tableExists(name) and catalog.getTable(name).isTemporary:
            before[name] = df.sparkSession.table(name)
    try:
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
        yield
    finally:
        for name, df in tables.items():
            if name in before:
                before[name].createOrReplaceTempView(name)
            else:
                df.sparkSession.catalog.dropTempView(name)


def run_query(spark: SparkSession, sql: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    with registered(tables):
        return spark.sql(sql)


def saved_query(
    spark: SparkSession,
    registry: DataFrame,
    job_id: str,
    tables: Mapping[str, DataFrame],
    sql_override: str | None = None,
) -> DataFrame:
    """Evaluate a read job's stored SQL, or ``sql_override`` when given."""
    job = find_job(registry, job_id, kind="read")
    return run_query(spark, sql_override or job.query, tables)


def export_lines(result: DataFrame) -> DataFrame:
    """Each row's values as text in column order, null as empty, joined by commas,
    never quoted. Column names may repeat."""
    columns = [f"_{k}" for k in range(len(result.columns))]
    return result.toDF(*columns).select(plain_line(*[F.col(c) for c in columns]).alias("line"))


def export_all(
    spark: SparkSession, registry: DataFrame, tables: Mapping[str, DataFrame]
) -> tuple[DataFrame, list[tuple[str, str]]]:
    """Lines of every valid read job, tagged with its id, and the refused jobs.

    Returns ``(lines, refused)`` where ``refused`` lists ``(id, reason)`` for jobs
    skipped by dispatch or whose SQL does not analyze.
    """
    jobs = dispatch(registry).select("id", "kind", "error", "query").collect()
    parts, refused = [], []
    for job in jobs:
        if job["kind"] != "read":
            if job["error"] is not None:
                refused.append((job["id"], job["error"]))
            continue
        try:
            result = run_query(spark, job["query"], tables)
            result.schema  # analysis errors surface here
        except Exception as exc:  # a broken saved query is reported, not fatal
            refused.append((job["id"], f"query_failed: {type(exc).__name__}"))
            continue
        parts.append(export_lines(result).select(F.lit(job["id"]).alias("job_id"), "line"))
    if not parts:
        empty = spark.createDataFrame([], "job_id string, line string")
        return empty, refused
    lines = parts[0]
    for part in parts[1:]:
        lines = lines.unionByName(part)
    return lines, refused


# Statements ---------------------------------------------------------------------

_INSERT_SELECT = re.compile(
    r"^\s*INSERT\s+INTO\s+(?P<table>\w+)\s*(?:\((?P<cols>[^)]*)\))?\s*(?P<query>(?:SELECT|WITH)\b.*?)\s*;?\s*$",
    re.IGNORECASE | re.DOTALL,
)
_INSERT_VALUES = re.compile(
    r"^\s*INSERT\s+INTO\s+(?P<table>\w+)\s*\((?P<cols>[^)]*)\)\s*VALUES\s*\((?P<binds>[^)]*)\)\s*;?\s*$",
    re.IGNORECASE | re.DOTALL,
)
_DELETE = re.compile(
    r"^\s*DELETE\s+FROM\s+(?P<table>\w+)\s*(?:WHERE\s+(?P<pred>.*?))?\s*;?\s*$",
    re.IGNORECASE | re.DOTALL,
)
_UPDATE = re.compile(
    r"^\s*UPDATE\s+(?P<table>\w+)\s+SET\s+(?P<sets>.*?)(?:\s+WHERE\s+(?P<pred>.*?))?\s*;?\s*$",
    re.IGNORECASE | re.DOTALL,
)
_MERGE = re.compile(
    r"^\s*MERGE\s+INTO\s+(?P<table>\w+)(?:\s+(?:AS\s+)?(?P<t>(?!USING\b)\w+))?"
    r"\s+USING\s+(?P<source>\w+)(?:\s+(?:AS\s+)?(?P<s>(?!ON\b)\w+))?\s+ON\s+(?P<on>.*?)"
    r"(?:\s+WHEN\s+MATCHED\s+THEN\s+UPDATE\s+SET\s+(?P<sets>.*?))?"
    r"(?:\s+WHEN\s+NOT\s+MATCHED\s+THEN\s+INSERT\s*\((?P<cols>[^)]*)\)\s*VALUES\s*\((?P<values>.*)\))?\s*;?\s*$",
    re.IGNORECASE | re.DOTALL,
)
# Quoted text, and the characters that matter for splitting a list of assignments.
_LIST_PART = re.compile(r"'(?:[^']|'')*'|`[^`]*`|[(),]|[^'`(),]+")


def split_list(text: str) -> list[str]:
    """``text`` split at commas outside quotes and parentheses."""
    parts, depth = [""], 0
    for token in _LIST_PART.findall(text):
        depth += (token == "(") - (token == ")")
        if token == "," and not depth:
            parts.append("")
        else:
            parts[-1] += token
    return [part.strip() for part in parts]


def column_name(table: DataFrame, name: str) -> str:
    """The column of ``table`` that ``name`` means, ignoring case as SQL does."""
    wanted = name.strip().rpartition(".")[2].strip("`").lower()
    for column in table.columns:
        if column.lower() == wanted:
            return column
    raise JobError(f"the table has no column {name.strip()!r}")


@dataclass(frozen=True)
class LoadStatement:
    """A positional insert: target table and the columns its binds fill, in order."""

    table: str
    columns: tuple[str, ...]


def load_statement(sql: str) -> LoadStatement:
    """Target table and bound columns of ``INSERT INTO t (cols) VALUES (:1, ...)``."""
    m = _INSERT_VALUES.match(sql or "")
    if not m:
        raise JobError("load job statement is not INSERT INTO t (cols) VALUES (...)")
    cols = tuple(c.strip() for c in m["cols"].split(","))
    binds = [b.strip() for b in m["binds"].split(",")]
    if len(binds) != len(cols):
        raise JobError(f"{len(binds)} binds for {len(cols)} columns")
    return LoadStatement(m["table"], cols)


@dataclass
class StatementResult:
    """New state of the changed table and the rows the statement inserted, if any."""

    table: str
    new_state: DataFrame
    inserted: DataFrame | None = None


def assignments(target: DataFrame, text: str) -> dict[str, Column]:
    """The values that ``a = x, b = y`` gives to columns of ``target``."""
    found = {}
    for part in split_list(text):
        column, _, value = part.partition("=")
        found[column_name(target, column)] = F.expr(value.strip())
    return found


def merge_statement(merge: re.Match, tables: Mapping[str, DataFrame]) -> StatementResult:
    """The target of a MERGE with its matched rows updated and unmatched source rows added.

    As in SQL, a target row that several source rows match is an error. It is looked for
    before the result is returned, over the columns of the condition alone.
    """
    name = table_name(tables, merge["table"])
    target, source = tables[name], tables[table_name(tables, merge["source"])]
    ours, theirs = merge["t"] or merge["table"], merge["s"] or merge["source"]
    updated = assignments(target, merge["sets"]) if merge["sets"] else {}
    added = {}
    if merge["cols"]:
        columns, values = split_list(merge["cols"]), split_list(merge["values"])
        if len(columns) != len(values):
            raise JobError(f"insert names {len(columns)} columns but has {len(values)} values")
        added = {column_name(target, c): F.expr(v) for c, v in zip(columns, values, strict=True)}

    rows = target.withColumn("_row", F.monotonically_increasing_id()).alias(ours)
    staged = source.withColumn("_staged", F.lit(True)).alias(theirs)
    condition = F.expr(merge["on"])
    matches = rows.join(staged, condition).groupBy("_row").count()
    if not matches.where("count > 1").isEmpty():
        raise JobError(f"several rows of {merge['source']} match one row of {name}")

    pairs = rows.join(staged, condition, "full" if added else "left")
    known, matched = F.col("_row").isNotNull(), F.col("_row").isNotNull() & F.col("_staged").isNotNull()
    values = []
    for field in target.schema.fields:
        old = F.col(f"{ours}.`{field.name}`")
        value = F.when(matched, updated.get(field.name, old)).when(known, old).otherwise(added.get(field.name, F.lit(None)))
        values.append(value.cast(field.dataType).alias(field.name))
    return StatementResult(name, pairs.select(*values))


def run_statement(spark: SparkSession, sql: str, tables: Mapping[str, DataFrame]) -> StatementResult:
    """Apply an INSERT ... SELECT, DELETE, UPDATE or MERGE to the named table and return
    its new state. The target must be one of ``tables``."""
    with registered(tables):
        return changed_table(spark, sql, tables)


def changed_table(spark: SparkSession, sql: str, tables: Mapping[str, DataFrame]) -> StatementResult:
    """What a statement makes of its target, while its tables are registered."""
    m = _INSERT_SELECT.match(sql or "")
    if m:
        name = table_name(tables, m["table"])
        target = tables[name]
        rows = spark.sql(m["query"])
        cols = [column_name(target, c) for c in m["cols"].split(",")] if m["cols"] else target.columns
        if len(cols) != len(rows.columns):
            raise JobError(f"insert names {len(cols)} columns but its query returns {len(rows.columns)}")
        rows = rows.toDF(*cols)
        full = rows.select(
            *[
                (F.col(c) if c in cols else F.lit(None)).cast(target.schema[c].dataType).alias(c)
                for c in target.columns
            ]
        )
        return StatementResult(name, loads.insert_select(target, full), full)
    m = _DELETE.match(sql or "")
    if m:
        name = table_name(tables, m["table"])
        target = tables[name]
        pred = F.expr(m["pred"]) if m["pred"] else F.lit(True)
        return StatementResult(name, loads.delete_where(target, pred))
    m = _UPDATE.match(sql or "")
    if m:
        name = table_name(tables, m["table"])
        target = tables[name]
        pred = F.expr(m["pred"]) if m["pred"] else F.lit(True)
        return StatementResult(name, loads.update_where(target, pred, assignments(target, m["sets"])))
    m = _MERGE.match(sql or "")
    if m:
        return merge_statement(m, tables)
    raise JobError("statement is not INSERT ... SELECT, DELETE, UPDATE or MERGE")


def table_name(tables: Mapping[str, DataFrame], name: str) -> str:
    """The key in ``tables`` that ``name`` means, ignoring case as SQL does."""
    for key in tables:
        if key.lower() == name.lower():
            return key
    raise JobError(f"statement targets unknown table {name!r}")


def run_job(
    spark: SparkSession,
    registry: DataFrame,
    job_id: str,
    tables: Mapping[str, DataFrame],
    sql_override: str | None = None,
) -> StatementResult | DataFrame:
    """Run a registry job by id: a read returns its result; a refresh or statement
    returns the changed table. Load jobs need records; see :func:`run_load_job`."""
    job = find_job(registry, job_id)
    sql = sql_override or job.query
    if job.kind == "read":
        return run_query(spark, sql, tables)
    if job.kind in ("refresh", "statement"):
        return run_statement(spark, sql, tables)
    raise JobError(f"job {job_id!r} is a load job; run it with run_load_job")


def run_load_job(
    registry: DataFrame,
    job_id: str,
    records: DataFrame,
    target: DataFrame,
    base: loads.LoadSpec | None = None,
    sql_override: str | None = None,
) -> tuple[LoadStatement, DataFrame]:
    """Check upload records for a W load job whose statement binds positional
    fields; returns the statement and the checked records (see plans.loads).

    Without ``base``, the target's columns and types alone decide what fits."""
    job = find_job(registry, job_id, kind="load")
    stmt = load_statement(sql_override or job.query)
    base = base or loads.plain_spec(target)
    bound = [column_name(target, c) for c in stmt.columns]
    rest = [f for f in base.struct.fields if f.name not in bound]
    ordered = [base.struct[c] for c in bound] + rest
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ordered)
    spec = loads.LoadSpec(
        schema=schema,
        key=base.key,
        required=base.required,
        max_lengths=base.max_lengths,
        bound=len(bound),
    )
    checked = loads.check_records(records, spec, target.select(base.key) if base.key else None)
    return stmt, checked


def export_all_to(
    spark: SparkSession, registry: DataFrame, tables: Mapping[str, DataFrame], out_root: str
) -> list[tuple[str, str]]:
    """Write every valid read job's lines to its own folder under ``out_root``
    (a new version each run, see strata.sinks.outputs) and the refused jobs, with
    their reasons, to ``_refused``."""
    from urllib.parse import quote

    from strata.sinks import outputs

    lines, refused = export_all(spark, registry, tables)
    jobs = [r["id"] for r in dispatch(registry).where(F.col("kind") == "read").select("id").collect()]
    failed = {job_id for job_id, _ in refused}
    for job_id in jobs:
        if job_id in failed:
            continue
        folder = f"{out_root.rstrip('/')}/{quote(job_id, safe='')}"
        outputs.write_text(lines.where(F.col("job_id") == job_id), "line", folder)
    listing = spark.createDataFrame(refused, "job_id string, reason string")
    outputs.write_text(
        listing.select(F.concat_ws(",", "job_id", "reason").alias("line")), "line",
        f"{out_root.rstrip('/')}/_refused", single_file=True,
    )
    return refused
