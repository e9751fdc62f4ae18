"""Positional CSV loads with rejects: bind each record's fields to a target schema,
accept records that fit its types and constraints, and set the rest aside with the
first reason that applies.

Checks, in order: ``SHORT_RECORD`` (fewer fields than bound columns),
``BAD_VALUE`` (a non-null field that does not convert), ``NULL_VALUE`` (a required
column is null), ``TOO_LONG`` (text over its length limit), ``DUPLICATE_KEY`` (the
key is already in the target or in an earlier accepted record). Earlier means
earlier in ``(file_name, record_no)``.

The duplicate check is two aggregates and joins on unique columns, never a window
per key, so one key holding many records does not end up in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    _parse_datatype_string,
)

from strata.functions.text import INTEGER_TEXT, csv_field_count, csv_record

# Decimal text: optional sign, digits and at most one decimal point.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# Calendar date text yyyy-MM-dd.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

REJECT_CODES = ("SHORT_RECORD", "BAD_VALUE", "NULL_VALUE", "TOO_LONG", "DUPLICATE_KEY")

ASSET_SCHEMA = (
    "asset_id bigint, hostname string, ip string, owner string, "
    "cost decimal(9,2), commissioned date"
)


@dataclass(frozen=True)
class LoadSpec:
    """Target of a positional load.

    ``schema`` lists the target columns; the first ``bound`` of them take the
    record's fields in order and the rest are loaded as null. Without a ``key`` no
    record is a duplicate.
    """

    schema: str
    key: str | None = None
    required: Sequence[str] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    bound: int | None = None

    @property
    def struct(self) -> StructType:
        return _parse_datatype_string(self.schema)

    @property
    def bound_count(self) -> int:
        return self.bound if self.bound is not None else len(self.struct.fields)


ASSET_LOAD = LoadSpec(
    schema=ASSET_SCHEMA,
    key="asset_id",
    required=("asset_id", "hostname"),
    max_lengths={"hostname": 40},
)


def plain_spec(target: DataFrame) -> LoadSpec:
    """A load into a table of which only the columns and their types are known."""
    return LoadSpec(", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in target.schema.fields))


def convert(text: Column, data_type: DataType) -> Column:
    """Convert field text to ``data_type``; null when it does not convert.

    Spaces around numbers and dates are ignored; text is kept exactly.
    """
    if isinstance(data_type, StringType):
        return text
    t = F.trim(text)
    if isinstance(data_type, (LongType, IntegerType)):
        return F.when(t.rlike(INTEGER_TEXT), t.try_cast(data_type))
    if isinstance(data_type, DecimalType):
        return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(data_type))
    if isinstance(data_type, DateType):
        return F.when(t.rlike(DATE_TEXT), F.try_to_date(t, "yyyy-MM-dd"))
    return t.try_cast(data_type)


def check_records(records: DataFrame, spec: LoadSpec, existing_keys: DataFrame | None = None) -> DataFrame:
    """Every record with its converted columns and ``error_code`` (null if accepted).

    ``records`` has ``file_name``, ``record_no`` and ``record`` (CSV text);
    ``existing_keys`` has the key column of rows already in the target, if it has a key.
    """
    fields = spec.struct.fields
    n = spec.bound_count
    text_schema = ", ".join(f"f{i} string" for i in range(n))
    parsed = records.select(
        "file_name",
        "record_no",
        "record",
        csv_field_count("record").alias("_fields"),
        F.from_csv("record", text_schema, {"escape": '"', "mode": "PERMISSIVE", "multiLine": "true"}).alias("_f"),
    )
    texts = [F.nullif(F.col(f"_f.f{i}"), F.lit("")) for i in range(n)]
    converted = []
    bad = F.lit(False)
    for i, fld in enumerate(fields):
        if i < n:
            value = convert(texts[i], fld.dataType)
            bad = bad | (texts[i].isNotNull() & value.isNull())
        else:
            value = F.lit(None).cast(fld.dataType)
        converted.append(value.cast(fld.dataType).alias(fld.name))

    typed = parsed.select("file_name", "record_no", "record", "_fields", *converted, bad.alias("_bad"))
    null_required = F.lit(False)
    for name in spec.required:
        null_required = null_required | F.col(name).isNull()
    too_long = F.lit(False)
    for name, limit in spec.max_lengths.items():
        too_long = too_long | (F.length(name) > limit)
    code = (
        F.when(F.col("_fields") < n, "SHORT_RECORD")
        .when(F.col("_bad"), "BAD_VALUE")
        .when(null_required, "NULL_VALUE")
        .when(F.coalesce(too_long, F.lit(False)), "TOO_LONG")
    )
    checked = typed.withColumn("error_code", code).drop("_fields", "_bad")
    if spec.key is None:
        return checked

    # The first passing record of each key, as a conditional min over all records:
    # filtering on error_code first would let the optimizer push the filter below
    # the CSV parse and repeat the parse once per reference in the condition.
    passing_order = F.when(F.col("error_code").isNull(), F.struct("file_name", "record_no"))
    firsts = (
        checked.groupBy(spec.key)
        .agg(F.min(passing_order).alias("_first"))
        .where(F.col("_first").isNotNull())
        .join(existing_keys.select(spec.key), spec.key, "left_anti")
        .select(
            F.col("_first.file_name").alias("file_name"),
            F.col("_first.record_no").alias("record_no"),
            F.lit(True).alias("_claims_key"),
        )
    )
    decided = checked.join(firsts, ["file_name", "record_no"], "left")
    final_code = F.when(
        F.col("error_code").isNull() & F.col("_claims_key").isNull(), F.lit("DUPLICATE_KEY")
    ).otherwise(F.col("error_code"))
    return decided.withColumn("error_code", final_code).drop("_claims_key")


def accepted_rows(checked: DataFrame, spec: LoadSpec) -> DataFrame:
    return checked.where(F.col("error_code").isNull()).select(*spec.struct.fieldNames())


def rejected_records(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("error_code").isNotNull()).select(
        "file_name", "record_no", "record", "error_code"
    )


def load_counts(checked: DataFrame) -> DataFrame:
    """Per file: records read, loaded, rejected, and rejects per code."""
    code = F.col("error_code")
    return checked.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(code.isNull()).alias("loaded"),
        F.count_if(code.isNotNull()).alias("rejected"),
        *[F.count_if(code == c).alias(c.lower()) for c in REJECT_CODES],
    )


def load_log_lines(checked: DataFrame, table: str) -> DataFrame:
    """The load log as ordered text lines: table name, loaded and rejected counts,
    then one line per reject with its file, record number and reason."""
    totals = checked.agg(
        F.count_if(F.col("error_code").isNull()).alias("loaded"),
        F.count_if(F.col("error_code").isNotNull()).alias("rejected"),
    )
    head = totals.select(
        F.posexplode(
            F.array(
                F.lit(f"table: {table}"),
                F.format_string("loaded: %d", "loaded"),
                F.format_string("rejected: %d", "rejected"),
            )
        ).alias("section", "line")
    ).select("section", F.lit("").alias("file_name"), F.lit(0).cast("bigint").alias("record_no"), "line")
    errors = rejected_records(checked).select(
        F.lit(3).alias("section"),
        "file_name",
        "record_no",
        F.format_string("%s:%d: %s", "file_name", "record_no", "error_code").alias("line"),
    )
    return head.unionByName(errors)


def bad_record_lines(checked: DataFrame, table: str) -> DataFrame:
    """The bad-record file as ordered text lines: the table's name, then each refused record as a
    CSV record of its file, number, text and reason."""
    head = checked.sparkSession.range(1).select(
        F.lit(0).alias("section"), F.lit("").alias("file_name"), F.lit(0).cast("bigint").alias("record_no"),
        F.lit(f"table: {table}").alias("line"),
    )
    rejected = rejected_records(checked)
    return head.unionByName(
        rejected.select(F.lit(1).alias("section"), "file_name", "record_no", csv_record(*rejected.columns).alias("line"))
    )


def merge_source(checked: DataFrame, spec: LoadSpec) -> DataFrame:
    """Records passing the non-key checks, the last per key by (file_name, record_no)."""
    cols = spec.struct.fieldNames()
    valid = checked.where(F.col("error_code").isNull() | (F.col("error_code") == "DUPLICATE_KEY"))
    latest = valid.groupBy(spec.key).agg(
        F.max_by(F.struct(*cols), F.struct("file_name", "record_no")).alias("_row")
    )
    return latest.select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def merge_into(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Upsert: rows of ``source`` replace target rows with the same key (nulls
    included); other target rows stay; new keys are inserted."""
    kept = target.join(source.select(key), key, "left_anti")
    return kept.unionByName(source.select(*target.columns))


def delete_where(target: DataFrame, predicate: Column) -> DataFrame:
    """Rows for which ``predicate`` is not true (a null predicate keeps the row)."""
    return target.where(~F.coalesce(predicate, F.lit(False)))


def update_where(target: DataFrame, predicate: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Assign columns on rows where ``predicate`` is true; each assignment sees the
    old row."""
    hit = F.coalesce(predicate, F.lit(False))
    return target.select(
        *[
            F.when(hit, assignments[c].cast(target.schema[c].dataType)).otherwise(F.col(c)).alias(c)
            if c in assignments
            else F.col(c)
            for c in target.columns
        ]
    )


def replace_by_key(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Delete every target row whose key occurs in ``batch``, then add the batch.

    A key has many rows, so this is not an upsert: all old rows of a batch key go.
    Null keys never match. The batch's keys are de-duplicated before the anti join,
    so the join's other side is as small as the set of keys.
    """
    keys = list(keys)
    batch_keys = batch.select(*keys).dropna().distinct()
    kept = target.join(batch_keys, keys, "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def insert_select(target: DataFrame, rows: DataFrame) -> DataFrame:
    """The target with ``rows`` appended (bag semantics)."""
    return target.unionByName(rows.select(*target.columns))
