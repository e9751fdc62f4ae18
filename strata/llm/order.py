"""Places of rows in an order, numbered by many tasks at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(rows: DataFrame, order: Sequence[Column], groups: Sequence[str] = ()) -> DataFrame:
    """``rows`` with ``place``, from 0 in each group by ``order``, and ``size``, the rows of the group.

    Rows are dealt into ranges of the order, so a group of any size is numbered by many tasks; rows that
    tie, equal ones too, get places of their own. Columns in ``groups`` must not be null. Both the rows
    and their ranges are checkpointed: places stay the same however often they are read.
    """
    groups = list(groups)
    keyed = rows.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    dealt = keyed.repartitionByRange(*map(F.col, groups), *order, F.col("_row"))
    dealt = dealt.withColumn("_part", F.spark_partition_id()).checkpoint()
    own = Window.partitionBy("_part", *groups).orderBy(*order, "_row")
    parts = dealt.groupBy("_part", *groups).agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "_part", *groups, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"), F.sum("_n").over(Window.partitionBy(*groups)).alias("size")
    )
    placed = dealt.withColumn("_nth", F.row_number().over(own)).join(parts, ["_part", *groups])
    return placed.withColumn("place", F.col("_before") + F.col("_nth") - 1).drop("_row", "_part", "_before", "_nth")
