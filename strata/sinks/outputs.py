"""Writing job results: text exports, versioned table states and load outputs.

* Nothing is overwritten or deleted. Every write goes to a new folder: the next
  version ``v=<n>`` under the path the caller names. The newest complete version
  (Spark's ``_SUCCESS`` marker) is the current content, so a rerun of an export
  replaces what readers see without removing the earlier output, readers never
  see a half-written version, and the state being read is never written over.
* A write is refused when the target overlaps a path the plan itself reads.
* Loads append rows as a batch named by the id of the run, so a stopped run that is
  resumed under its id finds its batch already written (or writes it once), while
  every new run adds its rows.
* A table's current rows are its newest version and the batches appended since.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import loads
from strata.sinks import batches

VERSION_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def _qualified(spark: SparkSession, path: str) -> str:
    p, fs = _fs(spark, path)
    return str(fs.makeQualified(p)).rstrip("/")


def check_not_reading(df: DataFrame, target: str) -> None:
    """Refuse to write ``df`` to ``target`` when the plan reads from inside it."""
    spark = df.sparkSession
    root = _qualified(spark, target) + "/"
    for source in df.inputFiles():
        if (_qualified(spark, source) + "/").startswith(root):
            raise ValueError(f"refusing to overwrite {target}: the result reads {source}")


def _next_version_path(spark: SparkSession, root: str) -> str:
    versions = _versions(spark, root)
    number = (versions[-1][0] + 1) if versions else 1
    return f"{root.rstrip('/')}/{VERSION_PREFIX}{number}"


def write_text(df: DataFrame, column: str, path: str, single_file: bool = False) -> str:
    """Write one line per row of ``column`` as the next version under ``path``;
    returns the version's folder.

    ``single_file`` gathers the lines into one file in their current order; use it
    for small outputs such as logs.
    """
    check_not_reading(df, path)
    target = _next_version_path(df.sparkSession, path)
    out = df.select(F.col(column).alias("value"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").text(target)
    return target


def write_csv_records(df: DataFrame, path: str) -> str:
    """Write ``df`` as headerless CSV, the next version under ``path``: values with
    commas, quotes or line breaks are quoted, inner quotes doubled, null and empty
    written as nothing, spaces kept. Returns the version's folder."""
    check_not_reading(df, path)
    target = _next_version_path(df.sparkSession, path)
    (
        df.write.mode("errorifexists")
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", False)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(target)
    )
    return target


# Versioned tables ---------------------------------------------------------------

def _versions(spark: SparkSession, root: str) -> list[tuple[int, bool]]:
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            done = fs.exists(spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            found.append((int(name[len(VERSION_PREFIX):]), done))
    return sorted(found)


def current_version_path(spark: SparkSession, root: str) -> str | None:
    complete = [n for n, done in _versions(spark, root) if done]
    return f"{root.rstrip('/')}/{VERSION_PREFIX}{complete[-1]}" if complete else None


def read_current(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The current state of a versioned table (empty if none was written)."""
    path = current_version_path(spark, root)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def write_new_state(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version of the table at ``root`` and return its
    path; it becomes current when the write completes.

    ``partition_by`` lays the version out by those columns (for example a report
    keyed by user and year, partitioned by year), so readers prune by them.
    """
    path = _next_version_path(df.sparkSession, root)
    check_not_reading(df, path)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def append_root(spark: SparkSession, root: str) -> str:
    """Where batches are appended to the table at ``root`` until its next version is written."""
    complete = [n for n, done in _versions(spark, f"{root}/versions") if done]
    return f"{root}/appended/after={complete[-1] if complete else 0}"


def read_table_state(base: DataFrame, root: str) -> DataFrame:
    """The current rows of the changed table at ``root``, which began as ``base``."""
    spark, schema = base.sparkSession, base.schema
    path = current_version_path(spark, f"{root}/versions")
    state = spark.read.schema(schema).parquet(path) if path else base
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    added = batches.read_batches(spark, append_root(spark, root), ddl)
    return state.unionByName(added.select(*schema.names))


# Loads --------------------------------------------------------------------------

def new_run_id() -> int:
    """An id for a new run of a load. Passing a stopped run's id again resumes that run, which then
    adds nothing twice; any other run adds its rows, also when it reads the same files."""
    return uuid.uuid4().int >> 68


def write_load_outputs(
    checked: DataFrame,
    spec: loads.LoadSpec,
    table_root: str,
    bad_path: str | None = None,
    log_path: str | None = None,
    table: str = "target",
    batch: int | None = None,
) -> int:
    """Append accepted rows as batch ``batch`` (default: a new run id) of the table at
    ``table_root``, and write the bad-record file and load log when paths are given."""
    batch = batch or new_run_id()
    checked = checked.persist()
    try:
        batches.write_batch(loads.accepted_rows(checked, spec), table_root, batch)
        if bad_path:
            write_text(loads.bad_record_lines(checked, table).orderBy("section", "file_name", "record_no"), "line", bad_path)
        if log_path:
            lines = loads.load_log_lines(checked, table).orderBy("section", "file_name", "record_no")
            write_text(lines, "line", log_path, single_file=True)
    finally:
        checked.unpersist()
    return batch
