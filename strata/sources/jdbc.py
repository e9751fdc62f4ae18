"""Reading the result of a SQL query from a relational database over JDBC.

Connection options (URL, user, password, driver) come from the caller, never from
this code. A query result is read in parallel when a numeric column and its range
are given: the query is wrapped as a derived table and split on that column.
Filters and projections applied to the result are pushed to the database.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_query(
    spark: SparkSession,
    url: str,
    query: str,
    options: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """The result of ``query`` run by the database, column names taken from the result."""
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", fetch_size)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    if partition_column is None:
        return reader.option("query", query).load()
    return (
        reader.option("dbtable", f"({query}) strata_query")
        .option("partitionColumn", partition_column)
        .option("lowerBound", lower_bound)
        .option("upperBound", upper_bound)
        .option("numPartitions", num_partitions or 8)
        .load()
    )
