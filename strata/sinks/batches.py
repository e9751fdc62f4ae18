"""Tables stored as a folder of numbered batches.

Each attempt to write batch ``n`` goes to its own new folder
``batch_id=n/attempt=k`` (nothing is overwritten or deleted). A batch counts as
written once one of its attempts is complete (Spark's ``_SUCCESS`` marker); a
batch that is already written is not written again, and readers take exactly one
complete attempt per batch. So a batch retried after a failed task, a lost
executor or a restarted stream never adds its rows twice, and an attempt that died
half-way is never read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"
ATTEMPT_COLUMN = "attempt"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def batch_path(table_path: str, batch_id: int) -> str:
    return f"{table_path.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def _attempts(spark: SparkSession, folder: str) -> list[tuple[int, bool, str]]:
    """(attempt number, complete, path) of the attempt folders under ``folder``."""
    p, fs = _fs(spark, folder)
    if not fs.exists(p):
        return []
    found = []
    prefix = f"{ATTEMPT_COLUMN}="
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            done = fs.exists(spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            found.append((int(name[len(prefix):]), done, str(status.getPath())))
    return sorted(found)


def committed_path(spark: SparkSession, table_path: str, batch_id: int) -> str | None:
    """The complete attempt of a batch that readers use, or None if it is not written."""
    complete = [path for _, done, path in _attempts(spark, batch_path(table_path, batch_id)) if done]
    return complete[0] if complete else None


def write_batch(
    df: DataFrame, table_path: str, batch_id: int, partition_by: Sequence[str] | None = None
) -> str:
    """Write batch ``batch_id`` unless it is already written; return the path used.

    ``partition_by`` lays the batch out in sub-folders by those columns.
    """
    spark = df.sparkSession
    folder = batch_path(table_path, batch_id)
    attempts = _attempts(spark, folder)
    for _, done, path in attempts:
        if done:
            return path
    number = (attempts[-1][0] + 1) if attempts else 0
    path = f"{folder}/{ATTEMPT_COLUMN}={number}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def committed_batches(
    spark: SparkSession, table_path: str, since: int = 0, before: int | None = None
) -> list[tuple[int, str]]:
    """(batch id, path of its complete attempt) for every written batch numbered
    from ``since`` and below ``before``; attempts are looked up only for those."""
    p, fs = _fs(spark, table_path)
    if not fs.exists(p):
        return []
    prefix = f"{BATCH_COLUMN}="
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            number = int(name[len(prefix):])
            if number < since or (before is not None and number >= before):
                continue
            path = committed_path(spark, table_path, number)
            if path is not None:
                found.append((number, path))
    return sorted(found)


def read_batches(
    spark: SparkSession, table_path: str, schema: str, before: int | None = None
) -> DataFrame:
    """All written batches of a table (or those numbered below ``before``), with
    ``batch_id``."""
    chosen = committed_batches(spark, table_path, before=before)
    full = f"{schema}, {BATCH_COLUMN} bigint"
    if not chosen:
        return spark.createDataFrame([], full)
    df = (
        spark.read.schema(f"{full}, {ATTEMPT_COLUMN} int")
        .option("basePath", table_path)
        .parquet(*[path for _, path in chosen])
    )
    return df.drop(ATTEMPT_COLUMN)


def latest_per_key(log: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Resolve an upsert log: for each key, the values of its newest batch."""
    newest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_row")
    )
    return newest.select(*keys, *[F.col(f"_row.{v}").alias(v) for v in values])
