"""File readers that keep each row's position in its file.

Spark's text and CSV readers do not number rows. These readers tag every row
with ``monotonically_increasing_id()`` in the scan, before any shuffle, together
with the start offset of the file split it came from, and turn that into a 1-based
number per file with :func:`strata.operators.ordered.number_in_scan_order`. Only
a per-split summary is windowed, so a large file is still read by many tasks.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import csv_quote
from strata.operators.ordered import number_in_scan_order


def _file_name(path_col, folder: str = ""):
    """A file's path inside ``folder``, the input path up to its first wildcard, so that files of
    the same name in different folders stay apart; the last part of the path without a folder."""
    last = F.url_decode(F.element_at(F.split(path_col, "/"), -1))
    if not folder:
        return last
    root = re.sub(r"^\w+:/*", "/", re.split(r"[^/]*[*?\[{]", folder)[0]).rstrip("/") + "/"
    path = F.url_decode(path_col)
    inside = F.instr(path, root)
    return F.when(inside > 0, F.substr(path, inside + len(root))).otherwise(last)


def with_file_columns(scan: DataFrame) -> DataFrame:
    """Add ``_file_path`` and ``_split`` (file split start) from the scan metadata.

    Works on batch and streaming file scans alike.
    """
    return scan.select(
        F.col("_metadata.file_path").alias("_file_path"),
        F.col("_metadata.file_block_start").alias("_split"),
        *scan.columns,
    )


def number_file_rows(tagged: DataFrame, value_cols: list[str], number: str, folder: str = "") -> DataFrame:
    """Number rows per file in scan order; ``tagged`` comes from
    :func:`with_file_columns` on a batch scan (or a streaming micro-batch) of ``folder``."""
    with_ids = tagged.withColumn("_scan_id", F.monotonically_increasing_id())
    numbered = number_in_scan_order(with_ids, ["_file_path"], "_split", number)
    return numbered.select(
        _file_name(F.col("_file_path"), folder).alias("file_name"), number, *value_cols
    )


def _numbered(scan: DataFrame, value_cols: list[str], number: str, folder: str) -> DataFrame:
    return number_file_rows(with_file_columns(scan), value_cols, number, folder)


def csv_record_reader(reader, schema: str = "cell string", multiline: bool = True):
    """Configure a (batch or streaming) reader for headerless CSV records."""
    return (
        reader.schema(schema)
        .option("multiLine", multiline)
        .option("lineSep", "\n")
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Physical lines of text files: ``file_name``, ``line_no`` (from 1), ``line``.

    Blank lines are kept and numbered. Files are split across tasks as usual.
    """
    scan = spark.read.text(path).withColumnRenamed("value", "line")
    return _numbered(scan, ["line"], "line_no", path)


def read_record_texts(spark: SparkSession, path: str) -> DataFrame:
    """The text of each CSV record: ``file_name``, ``record_no`` (from 1, blank lines not
    counted) and ``record``. Quoted fields may hold line breaks, so a file is read by one task."""
    scan = with_file_columns(report_record_reader(spark.read).csv(path))
    text = F.coalesce(F.regexp_replace("_record", r"\r?\n\z", ""), csv_quote("cell"))
    records = scan.withColumn("record", text).where(F.trim("record") != "")
    return number_file_rows(records, ["record"], "record_no", path)


def read_csv_records(
    spark: SparkSession, path: str, schema: str = "cell string", multiline: bool = True
) -> DataFrame:
    """CSV records of headerless files with ``file_name`` and ``record_no`` (from 1).

    Quoted fields may hold line breaks when ``multiline`` is set; such files are
    not splittable, so parallelism comes from having many files. Fields past the
    schema are ignored.
    """
    scan = csv_record_reader(spark.read, schema, multiline).csv(path)
    cols = [f.name for f in scan.schema.fields]
    return _numbered(scan, cols, "record_no", path)


def report_record_reader(reader):
    """Configure a (batch or streaming) reader for report files: ``cell``, the first field, and
    ``_record``, the whole text of a record that has more."""
    return csv_record_reader(reader, "cell string, _record string").option("columnNameOfCorruptRecord", "_record")


def number_report_records(tagged: DataFrame, folder: str = "") -> DataFrame:
    """``file_name``, ``record_no`` (from 1), ``cell`` and ``more_fields``, the fields behind the
    first, of rows read with :func:`report_record_reader` and :func:`with_file_columns`."""
    records = number_file_rows(tagged, ["cell", "_record"], "record_no", folder)
    field = r',("(?:[^"]++|"")*+"|[^,]*+)'
    text = F.concat(F.lit(","), F.regexp_replace("_record", r"\r?\n\z", ""))
    fields = F.regexp_extract_all(text, F.lit(field), 1)
    plain = F.transform(
        F.slice(fields, 2, F.size(fields)),
        lambda field: F.when(
            field.startswith('"'), F.replace(F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
        ).otherwise(field),
    )
    more = F.coalesce(plain, F.array().cast("array<string>"))
    return records.select("file_name", "record_no", "cell", more.alias("more_fields"))


def read_report_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of headerless report files with all their fields, as report loads take them."""
    return number_report_records(with_file_columns(report_record_reader(spark.read).csv(path)), path)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV files with a header, letting the reader infer column types.

    Surrounding spaces are trimmed so stray spaces do not turn numbers into text.
    Inference scans the input once more; declare a schema for production loads.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("ignoreLeadingWhiteSpace", True)
        .option("ignoreTrailingWhiteSpace", True)
        .csv(path)
        .withColumn("file_name", _file_name(F.col("_metadata.file_path")))
    )
