"""Approximate most-frequent items per group from bounded, mergeable summaries.

Each task reads its partition in Arrow batches and keeps, per group, a
Misra-Gries summary of at most ``k`` counters: a batch's item counts are added to
the summary, and when it holds more than ``k`` items the (k+1)-th largest count is
subtracted from every counter and the non-positive ones are dropped. Task
summaries are then summed per (group, item) by Spark. The summed count of an item
under-counts its true count by at most N / (k + 1), N being the group's number of
rows, and any item whose true count exceeds that bound is present. Memory per task
is ``k`` counters per group plus one Arrow batch, whatever the data size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def _merge(summary: pd.Series | None, counts: pd.Series, k: int) -> pd.Series:
    merged = counts if summary is None else summary.add(counts, fill_value=0)
    if len(merged) > k:
        threshold = merged.nlargest(k + 1).iloc[-1]
        merged = merged[merged > threshold] - threshold
    return merged


def item_summaries(df: DataFrame, groups: Sequence[str], item: str, k: int) -> DataFrame:
    """Per task and group, up to ``k`` (item, count) counters."""
    groups = list(groups)
    fields = [df.schema[c] for c in groups] + [
        df.schema[item],
        StructField("count", LongType()),
    ]
    schema = StructType(fields)

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summaries: dict[tuple, pd.Series] = {}
        for batch in batches:
            counts = batch.groupby(groups + [item], dropna=False).size()
            for key, part in counts.groupby(level=list(range(len(groups)))):
                key = key if isinstance(key, tuple) else (key,)
                series = part.droplevel(list(range(len(groups))))
                summaries[key] = _merge(summaries.get(key), series, k)
        for key, series in summaries.items():
            out = pd.DataFrame({item: series.index, "count": series.values.astype("int64")})
            for name, value in zip(groups, key):
                out[name] = value
            yield out[[*groups, item, "count"]]

    return df.select(*groups, item).mapInPandas(summarize, schema)


def frequent_items(df: DataFrame, groups: Sequence[str], item: str, k: int = 2000) -> DataFrame:
    """Estimated count per (group, item) for the items that survive the summaries."""
    return (
        item_summaries(df, groups, item, k)
        .groupBy(*groups, item)
        .agg(F.sum("count").alias("estimate"))
    )
