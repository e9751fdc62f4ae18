"""Per-user monthly watch totals kept current from a stream of viewing-log files.

The stream is aggregated by ``(user, year, month)`` with Structured Streaming's
state store (no watermark: a late play still updates its own month, however
late). Each micro-batch's updated totals are written to an upsert log folder
named by the batch id; a batch replayed after a restart finds its output already
written, and readers take the newest total per key. Progress and aggregation state
live in the checkpoint folder, so a restarted job resumes and counts every row
once.

With a lateness cutoff, rows that arrive more than the cutoff after their play
started are written unchanged to a side table (a file sink, exactly once by its
own log) and change no total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import watch
from strata.sinks import batches
from strata.sources.tables import WATCH_EVENTS

TOTALS_KEY = ("user_id", "year", "month")
TOTALS_SCHEMA = "user_id string, year int, month int, total bigint"


def _too_late(late_after_seconds: int):
    delay_us = F.unix_micros("received_at") - F.col("ts") * F.lit(1_000_000)
    return delay_us > F.lit(late_after_seconds * 1_000_000)


def run_monthly_totals(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    totals_path: str,
    too_late_path: str | None = None,
    late_after_seconds: int | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every file now in ``source`` and stop (``availableNow`` trigger).

    Run it again later, with the same checkpoint, to take files that arrived since.
    """
    reader = spark.readStream.schema(WATCH_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    events = reader.parquet(source)
    queries = []
    if too_late_path is not None:
        late = _too_late(late_after_seconds)
        queries.append(
            events.where(late)
            .writeStream.format("parquet")
            .option("path", too_late_path)
            .option("checkpointLocation", f"{checkpoint}/too_late")
            .trigger(availableNow=True)
            .start()
        )
        events = events.where(~late)
    totals = (
        watch.plays(events)
        .groupBy(*TOTALS_KEY)
        .agg(F.sum("duration").cast("bigint").alias("total"))
    )
    queries.append(
        totals.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: batches.write_batch(df, totals_path, batch_id))
        .option("checkpointLocation", f"{checkpoint}/totals")
        .trigger(availableNow=True)
        .start()
    )
    for query in queries:
        query.awaitTermination()


def read_monthly_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    """Current totals: the newest value of every ``(user, year, month)``."""
    log = batches.read_batches(spark, totals_path, TOTALS_SCHEMA)
    return batches.latest_per_key(log, TOTALS_KEY, ["total"])


def read_too_late(spark: SparkSession, too_late_path: str) -> DataFrame:
    return spark.read.schema(WATCH_EVENTS).parquet(too_late_path)
