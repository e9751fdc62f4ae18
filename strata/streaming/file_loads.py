"""Loads that take files as they land in a folder, each file exactly once.

Each job is a Structured Streaming query over a file source. Its checkpoint
records which files were taken; a micro-batch is processed in ``foreachBatch``
with the same DataFrame plans as the batch jobs, and its output goes to folders
named by the batch id (see :mod:`strata.sinks.batches`), so a batch replayed after
a restart finds its output already written and nothing is loaded twice.

Files are taken in the order the file source lists them (modification time).
Jobs whose result depends on file order (replace-by-key, loads with duplicate
checks) build on the output of the batches before them and, within a micro-batch,
apply files in file-name order, so files must land in name order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import loads, reports, watch_csv
from strata.sinks import batches
from strata.sources.files import number_file_rows, number_report_records, report_record_reader, with_file_columns
from strata.sources.tables import AUDIT_LINES

PLAY_SCHEMA = (
    "file_name string, line_no bigint, user_id string, episode_id bigint, ts timestamp, "
    "duration bigint"
)
LINE_REJECT_SCHEMA = "file_name string, line_no bigint, line string, reason string"
ORPHAN_SCHEMA = "file_name string, record_no bigint, line_pos int, line string, is_header boolean"
RECORD_REJECT_SCHEMA = "file_name string, record_no bigint, record string, error_code string"
LOG_SCHEMA = "section int, file_name string, record_no bigint, line string"


def _start(stream: DataFrame, checkpoint: str, handle) -> None:
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _text_stream(spark: SparkSession, source: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return with_file_columns(reader.text(source).withColumnRenamed("value", "line"))


def _record_stream(spark: SparkSession, source: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return with_file_columns(report_record_reader(reader).csv(source))


# Watch-log CSV ------------------------------------------------------------------

def run_watch_csv_ingest(
    spark: SparkSession, source: str, checkpoint: str, plays_path: str, rejects_path: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Typed plays and rejected lines of every watch-log CSV file in ``source``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = number_file_rows(batch, ["line"], "line_no")
        classified = watch_csv.classify_lines(lines).persist()
        batches.write_batch(watch_csv.accepted_plays(classified), plays_path, batch_id)
        batches.write_batch(watch_csv.rejected_lines(classified), rejects_path, batch_id)
        classified.unpersist()

    _start(_text_stream(spark, source, max_files_per_trigger), checkpoint, handle)


def read_plays(spark: SparkSession, plays_path: str) -> DataFrame:
    return batches.read_batches(spark, plays_path, PLAY_SCHEMA).drop(batches.BATCH_COLUMN)


def read_line_rejects(spark: SparkSession, rejects_path: str) -> DataFrame:
    return batches.read_batches(spark, rejects_path, LINE_REJECT_SCHEMA).drop(batches.BATCH_COLUMN)


# Sectioned reports --------------------------------------------------------------

def _parsed_batch(batch: DataFrame) -> DataFrame:
    return reports.parse_reports(number_report_records(batch))


def run_report_append(
    spark: SparkSession, source: str, checkpoint: str, appended_path: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Append the body lines of every report file in ``source``, each file once."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = _parsed_batch(batch)
        body = parsed.where(~F.col("is_header")).select("ip", "line")
        batches.write_batch(body, appended_path, batch_id)

    _start(_record_stream(spark, source, max_files_per_trigger), checkpoint, handle)


def read_appended(spark: SparkSession, target: DataFrame, appended_path: str) -> DataFrame:
    """The target with every appended batch."""
    added = batches.read_batches(spark, appended_path, AUDIT_LINES).drop(batches.BATCH_COLUMN)
    return target.select("ip", "line").unionByName(added)


STATE_BUCKETS = 64
BUCKET_COLUMN = "bucket"


def state_bucket(buckets: int = STATE_BUCKETS):
    """The hash bucket of a stored line's host key."""
    return F.pmod(F.xxhash64("ip"), F.lit(buckets)).cast("int")


SNAPSHOTS = "snapshots"


def _snapshots_path(states_path: str) -> str:
    return f"{states_path.rstrip('/')}/{SNAPSHOTS}"


def _bucket_versions(
    spark: SparkSession, states_path: str, since: int, before: int
) -> dict[int, str]:
    """For each bucket, the folder of its newest version written by a batch numbered
    from ``since`` and below ``before`` (listing only: one directory per batch and
    bucket)."""
    latest: dict[int, str] = {}
    prefix = f"{BUCKET_COLUMN}="
    for _, path in batches.committed_batches(spark, states_path, since, before):
        root = spark._jvm.org.apache.hadoop.fs.Path(path)
        fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(prefix):
                latest[int(name[len(prefix):])] = str(status.getPath())
    return latest


def current_state(
    spark: SparkSession, base: DataFrame, states_path: str, before: int, buckets: int = STATE_BUCKETS
) -> DataFrame:
    """The stored lines as left by the batches before ``before``.

    The starting point is the newest snapshot that covers only batches before
    ``before`` (see :func:`compact_store`), or ``base`` if there is none; on top of
    it, every bucket rewritten by a later batch is taken from its newest version.
    """
    snapshots = batches.committed_batches(spark, _snapshots_path(states_path), before=before + 1)
    since = snapshots[-1][0] if snapshots else 0
    versions = _bucket_versions(spark, states_path, since, before)
    if snapshots:
        stored = spark.read.schema(f"{AUDIT_LINES}, {BUCKET_COLUMN} int").parquet(snapshots[-1][1])
        untouched = stored.where(~F.col(BUCKET_COLUMN).isin(list(versions))).select("ip", "line")
    else:
        untouched = base.select("ip", "line").where(~state_bucket(buckets).isin(list(versions)))
    if not versions:
        return untouched
    written = spark.read.schema(AUDIT_LINES).parquet(*versions.values())
    return untouched.unionByName(written)


def compact_store(
    spark: SparkSession, base: DataFrame, states_path: str, through: int,
    buckets: int = STATE_BUCKETS,
) -> str:
    """Write the store as left by the batches before ``through`` as one snapshot,
    laid out by bucket, and return its path.

    Readers start from the newest snapshot and list only the batches after it, so
    the listing per micro-batch stays short however long a stream runs, and
    buckets no later batch touched are read by partition pruning. Writing it again
    for the same ``through`` finds it written; batch folders before it stay where
    they are for the caller to remove.
    """
    state = current_state(spark, base, states_path, through, buckets)
    state = state.withColumn(BUCKET_COLUMN, state_bucket(buckets))
    return batches.write_batch(
        state, _snapshots_path(states_path), through, partition_by=[BUCKET_COLUMN]
    )


def run_report_replace(
    spark: SparkSession, source: str, checkpoint: str, base: DataFrame, states_path: str,
    orphans_path: str, max_files_per_trigger: int | None = None, buckets: int = STATE_BUCKETS,
    compact_every: int | None = None,
) -> None:
    """Apply report files in arrival order: each replaces the stored lines of the
    hosts it reports. Files taken together in one micro-batch are applied in
    file-name order.

    The store is kept in ``buckets`` hash buckets of the host key. A batch rewrites
    only the buckets holding hosts it reports, as new folders of its own; the other
    buckets and every earlier version stay as they are, so the work per batch
    follows the touched buckets, not the whole store, and nothing is written over.
    With ``compact_every``, every that many batches the whole store is written as a
    snapshot (:func:`compact_store`) that later batches and readers start from.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = _parsed_batch(batch).persist()
        touched = [
            row[0]
            for row in reports.batch_keys(parsed).select(state_bucket(buckets)).distinct().collect()
        ]  # at most ``buckets`` numbers
        state = current_state(spark, base, states_path, batch_id, buckets)
        state = state.where(state_bucket(buckets).isin(touched))
        new_state = reports.report_replace_in_file_order(state, parsed).withColumn(
            BUCKET_COLUMN, state_bucket(buckets)
        )
        batches.write_batch(new_state, states_path, batch_id, partition_by=[BUCKET_COLUMN])
        batches.write_batch(reports.orphan_lines(parsed), orphans_path, batch_id)
        parsed.unpersist()
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_store(spark, base, states_path, batch_id + 1, buckets)

    _start(_record_stream(spark, source, max_files_per_trigger), checkpoint, handle)


def read_replaced(
    spark: SparkSession, base: DataFrame, states_path: str, buckets: int = STATE_BUCKETS
) -> DataFrame:
    return current_state(spark, base, states_path, 1 << 62, buckets)


def read_orphans(spark: SparkSession, orphans_path: str) -> DataFrame:
    """Lines under no host key, returned by every applied batch of the replace stream."""
    return batches.read_batches(spark, orphans_path, ORPHAN_SCHEMA)


# Asset CSV load -----------------------------------------------------------------

def run_asset_load(
    spark: SparkSession, source: str, checkpoint: str, register: DataFrame, out_path: str,
    spec: loads.LoadSpec = loads.ASSET_LOAD, table: str = "asset_register",
    max_files_per_trigger: int | None = None,
) -> None:
    """Load upload files in arrival order with the checks of the batch load. A key
    taken by the register or by an earlier file's accepted record is a duplicate;
    within one micro-batch, earlier means earlier in (file_name, record_no).

    ``out_path`` receives ``accepted``, ``rejects`` and ``log`` batch folders.
    """
    accepted_path, rejects_path, log_path = (f"{out_path}/{p}" for p in ("accepted", "rejects", "log"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        data = batch.where(F.trim("line") != "").withColumnRenamed("line", "record")
        records = number_file_rows(data, ["record"], "record_no")
        earlier = batches.read_batches(spark, accepted_path, spec.schema, before=batch_id)
        existing = register.select(spec.key).unionByName(earlier.select(spec.key))
        checked = loads.check_records(records, spec, existing).persist()
        batches.write_batch(loads.accepted_rows(checked, spec), accepted_path, batch_id)
        batches.write_batch(loads.rejected_records(checked), rejects_path, batch_id)
        batches.write_batch(loads.load_log_lines(checked, table), log_path, batch_id)
        checked.unpersist()

    _start(_text_stream(spark, source, max_files_per_trigger), checkpoint, handle)


def read_loaded(spark: SparkSession, out_path: str, spec: loads.LoadSpec = loads.ASSET_LOAD) -> DataFrame:
    return batches.read_batches(spark, f"{out_path}/accepted", spec.schema).drop(batches.BATCH_COLUMN)


def read_record_rejects(spark: SparkSession, out_path: str) -> DataFrame:
    return batches.read_batches(spark, f"{out_path}/rejects", RECORD_REJECT_SCHEMA).drop(
        batches.BATCH_COLUMN
    )


def read_load_log(spark: SparkSession, out_path: str) -> DataFrame:
    """The load log lines of every batch, in batch, section and record order."""
    log = batches.read_batches(spark, f"{out_path}/log", LOG_SCHEMA)
    return log.orderBy(batches.BATCH_COLUMN, "section", "file_name", "record_no")

