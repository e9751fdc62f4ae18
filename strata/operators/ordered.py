"""Order-dependent operators that stay parallel when one key holds much of the data.

A plain ``Window.partitionBy(key).orderBy(pos)`` sends every row of a key to one
task. These operators split each key into buckets of bounded size (a range of the
ordering column), run the window inside each ``(key, bucket)`` and carry values
from earlier buckets through a small per-bucket table that is joined back. Work
per task is bounded by the bucket size, not by the size of the largest key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_bucket"


def carry_forward(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    marker: Column,
    bucket: Column,
    out: str,
) -> DataFrame:
    """Add column ``out``: the latest non-null ``marker`` at or before each row.

    ``marker`` is usually a struct, so that a marker holding a null value still
    counts as set. ``bucket`` must not decrease as ``order`` increases within a key.
    """
    keys = list(keys)
    marked = df.withColumn("_marker", marker).withColumn(_BUCKET, bucket)
    within = (
        Window.partitionBy(*keys, _BUCKET)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = marked.withColumn("_local", F.last("_marker", ignorenulls=True).over(within))

    # The last marker of each bucket comes from the marker rows only (a sort-based
    # aggregate, since the marker is a struct); every bucket is listed by a cheap
    # hash distinct so buckets without a marker still receive a carry.
    last_marker = (
        marked.where(F.col("_marker").isNotNull())
        .groupBy(*keys, _BUCKET)
        .agg(F.max_by("_marker", F.col(order)).alias("_last"))
    )
    per_bucket = marked.select(*keys, _BUCKET).distinct().join(last_marker, [*keys, _BUCKET], "left")
    earlier = (
        Window.partitionBy(*keys)
        .orderBy(_BUCKET)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = per_bucket.select(
        *keys, _BUCKET, F.last("_last", ignorenulls=True).over(earlier).alias("_carry")
    )
    joined = local.join(carry, on=[*keys, _BUCKET], how="left")
    return joined.withColumn(out, F.coalesce("_local", "_carry")).drop(
        "_marker", "_local", "_carry", _BUCKET
    )


def previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    bucket: Column,
    out: str,
) -> DataFrame:
    """Add column ``out``: ``value`` of the row just before, in ``order`` within ``keys``."""
    keys = list(keys)
    b = df.withColumn(_BUCKET, bucket)
    within = Window.partitionBy(*keys, _BUCKET).orderBy(order)
    local = b.withColumn("_local", F.lag(value).over(within))
    per_bucket = b.groupBy(*keys, _BUCKET).agg(F.max_by(value, order).alias("_last"))
    carry = per_bucket.select(
        *keys, _BUCKET,
        F.lag("_last").over(Window.partitionBy(*keys).orderBy(_BUCKET)).alias("_carry"),
    )
    joined = local.join(carry, on=[*keys, _BUCKET], how="left")
    first_in_bucket = F.row_number().over(within) == 1
    return (
        joined.withColumn(out, F.when(first_in_bucket, F.col("_carry")).otherwise(F.col("_local")))
        .drop("_local", "_carry", _BUCKET)
    )


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: Column,
    bucket: Column,
    out: str,
) -> DataFrame:
    """Add column ``out``: the sum of ``value`` over rows at or before each row."""
    keys = list(keys)
    b = df.withColumn("_value", value).withColumn(_BUCKET, bucket)
    within = (
        Window.partitionBy(*keys, _BUCKET)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = b.withColumn("_local", F.sum("_value").over(within))
    per_bucket = b.groupBy(*keys, _BUCKET).agg(F.sum("_value").alias("_total"))
    earlier = (
        Window.partitionBy(*keys)
        .orderBy(_BUCKET)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = per_bucket.select(*keys, _BUCKET, F.sum("_total").over(earlier).alias("_carry"))
    joined = local.join(carry, on=[*keys, _BUCKET], how="left")
    total = F.col("_local") + F.coalesce(F.col("_carry"), F.lit(0))
    return joined.withColumn(out, total).drop("_value", "_local", "_carry", _BUCKET)


def number_in_scan_order(df: DataFrame, group: Sequence[str], split: str, out: str) -> DataFrame:
    """Number rows 1, 2, ... per ``group`` in the order a file scan produced them.

    Call on a scan that carries ``_scan_id`` = ``monotonically_increasing_id()``
    taken before any shuffle, and ``split`` = the start offset of the file split a
    row came from. Within one split the ids rise with the file position; splits of a
    file are ordered by their start offset. Only a per-split summary is windowed.
    """
    group = list(group)
    per_split = df.groupBy(*group, split).agg(
        F.min("_scan_id").alias("_first_id"), F.count(F.lit(1)).alias("_rows")
    )
    earlier = (
        Window.partitionBy(*group).orderBy(split).rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = per_split.select(
        *group, split, "_first_id",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"),
    )
    numbered = df.join(offsets, on=[*group, split], how="inner")
    return numbered.withColumn(
        out, F.col("_offset") + (F.col("_scan_id") - F.col("_first_id")) + F.lit(1)
    ).drop("_offset", "_first_id")


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, rank: str = "rank"
) -> DataFrame:
    """Keep the first ``n`` rows of each group by ``order`` and number them from 1.

    Spark plans ``row_number() <= n`` with a partial group limit before the shuffle,
    so each task sends at most ``n`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)
