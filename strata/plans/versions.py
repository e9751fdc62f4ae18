"""History of a table from its written versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def row_history(versions: Sequence[DataFrame], writers: Sequence[str | None]) -> DataFrame:
    """One row for each distinct row and unbroken run of versions that hold it.

    ``versions`` are a table's states from version 0 on, without repeated rows, and ``writers``
    the jobs that wrote them. Adds first_version, last_version and job_id, the writer of the first.
    """
    columns = versions[0].columns
    held = None
    for number, state in enumerate(versions):
        state = state.select(*columns, F.lit(number).alias("_version"))
        held = state if held is None else held.unionByName(state)
    # in an unbroken run, version and place grow together
    place = F.row_number().over(Window.partitionBy(*columns).orderBy("_version"))
    runs = held.withColumn("_run", F.col("_version") - place).groupBy(*columns, "_run")
    history = runs.agg(F.min("_version").alias("first_version"), F.max("_version").alias("last_version"))
    names = F.array(*[F.lit(writer).cast("string") for writer in writers])
    return history.drop("_run").withColumn("job_id", F.get(names, F.col("first_version")))
