"""Validate the viewing log into clean plays and a quarantine of refused rows.

A row is refused for the first of: ``missing_user`` (null or empty after trimming),
``missing_episode``, ``missing_duration``, ``negative_duration``, ``redelivery``.
Rows that pass the first four checks and are equal in normalized user, episode,
ts, duration and normalized device (nulls equal) are deliveries of one play: the
earliest ``received_at`` stays and every other copy is a re-delivery.

Re-deliveries are found with aggregates only: identical raw rows are counted once,
the kept row of each play is a ``min`` per play over a fixed-width order key, and
the copies to quarantine are expanded from the counts. A play delivered many times never lands in one window.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.calendar import epoch_to_timestamp
from strata.functions.text import is_present, normalized_key

RAW_COLUMNS = ("user_id", "episode_id", "ts", "duration", "device", "received_at")
PLAY_KEY = ("_user", "episode_id", "ts", "duration", "_device")
REASONS = ("missing_user", "missing_episode", "missing_duration", "negative_duration", "redelivery")


def _checked(events: DataFrame) -> DataFrame:
    user = normalized_key("user_id")
    reason = (
        F.when(~F.coalesce(is_present(user), F.lit(False)), "missing_user")
        .when(F.col("episode_id").isNull(), "missing_episode")
        .when(F.col("duration").isNull(), "missing_duration")
        .when(F.col("duration") < 0, "negative_duration")
    )
    return events.select(*RAW_COLUMNS).withColumn("reason", reason)


def _deliveries(events: DataFrame) -> DataFrame:
    """Distinct passing raw rows with their copy count and whether they are the
    delivery kept for their play."""
    passing = _checked(events).where(F.col("reason").isNull()).drop("reason")
    distinct_raw = (
        passing.groupBy(*RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .withColumn("_user", normalized_key("user_id"))
        .withColumn("_device", normalized_key("device"))
    )
    # The kept delivery of a play is the one with the smallest order key: received_at
    # (microseconds), ties broken by a 64-bit hash of the raw spelling. Packed into one
    # decimal, its minimum is a hash aggregation with map-side combining, not a sort.
    order_key = (
        F.unix_micros("received_at").cast("decimal(38,0)") * F.lit(Decimal(2**64))
        + (F.xxhash64("user_id", "device").cast("decimal(38,0)") + F.lit(Decimal(2**63)))
    ).cast("decimal(38,0)")
    distinct_raw = distinct_raw.withColumn("_order", order_key)
    kept = (
        distinct_raw.groupBy(*PLAY_KEY)
        .agg(F.min("_order").alias("_kept"))
        .select(*[F.col(c).alias(f"_k{c}") for c in PLAY_KEY], "_kept")
    )
    cond = [F.col(c).eqNullSafe(F.col(f"_k{c}")) for c in PLAY_KEY]
    joined = distinct_raw.join(kept, cond, "inner").drop(*[f"_k{c}" for c in PLAY_KEY])
    is_kept = F.col("_order") == F.col("_kept")
    return joined.withColumn("_is_kept", is_kept)


def clean_plays(events: DataFrame) -> DataFrame:
    """One row per kept delivery: normalized user and device, episode, ts as a
    timestamp, duration and received_at.

    Deliveries of a play differ in nothing else that is returned, so the earliest
    ``received_at`` stands for the kept one and rows are sent once, combined before.
    """
    passing = _checked(events).where(F.col("reason").isNull() & F.col("received_at").isNotNull())
    return (
        passing.withColumn("_user", normalized_key("user_id"))
        .withColumn("_device", normalized_key("device"))
        .groupBy(*PLAY_KEY)
        .agg(F.min("received_at").alias("received_at"))
        .select(
            F.col("_user").alias("user_id"),
            "episode_id",
            epoch_to_timestamp("ts").alias("ts"),
            "duration",
            F.col("_device").alias("device"),
            "received_at",
        )
    )


def quarantine(events: DataFrame) -> DataFrame:
    """Every refused row with its original columns and the first reason."""
    refused = _checked(events).where(F.col("reason").isNotNull())
    redelivered = (
        _deliveries(events)
        .withColumn("_extra", F.col("_copies") - F.when(F.col("_is_kept"), 1).otherwise(0))
        .where(F.col("_extra") > 0)
        .select(*RAW_COLUMNS, F.explode(F.sequence(F.lit(1), F.col("_extra"))).alias("_copy"))
        .select(*RAW_COLUMNS, F.lit("redelivery").alias("reason"))
    )
    return refused.unionByName(redelivered)


def write_clean_and_quarantine(events: DataFrame, clean_root: str, quarantine_root: str) -> tuple[str, str]:
    """Write the clean plays and the quarantine as new versions of their tables
    (see strata.sinks.outputs); returns the two version folders."""
    from strata.sinks import outputs

    return (
        outputs.write_new_state(clean_plays(events), clean_root),
        outputs.write_new_state(quarantine(events), quarantine_root),
    )

