"""Sectioned host-audit reports: parse records into keyed lines and load them.

A report file is a sequence of CSV records whose first field is used. A record
whose cell contains the header marker starts a section; its host key applies to
the records after it in the same file. A *packed* header carries its body lines
inside the cell, one per line.

The key is carried forward with :func:`strata.operators.ordered.carry_forward`
over buckets of ``chunk_records`` records, so a large file is parsed by many
tasks instead of one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import csv_record
from strata.operators.ordered import carry_forward, running_sum

HEADER_MARKER = "IPAddress"
# Words that mark a header cell whose body lines are packed inside it.
PACKED_WORDS = ("passwd", "shadow")
LONG_LINE_CHARS = 50
WIDE_HEADER_FIELDS = 50
DEFAULT_CHUNK_RECORDS = 1 << 20

PARSED_COLUMNS = ("file_name", "record_no", "line_pos", "ip", "line", "is_header")


def _first_line(cell):
    return F.regexp_replace(F.substring_index(cell, "\n", 1), "\r$", "")


def classify_records(
    records: DataFrame,
    marker: str = HEADER_MARKER,
    packed_words: Sequence[str] = PACKED_WORDS,
) -> DataFrame:
    """Flag header and packed records and extract each header's key.

    Blank cells are dropped. ``key`` is the text between the first and second
    hyphen of the cell's first line (or to its end), untrimmed; null without a
    hyphen. ``field_count`` is 1 plus the number of further fields.
    """
    cell = F.col("cell")
    header = cell.contains(marker)
    second_token = F.get(F.split(cell, "-", -1), 1)
    packed = header & F.coalesce(
        F.exists(F.array(*[F.lit(w) for w in packed_words]), lambda w: second_token.contains(w)),
        F.lit(False),
    )
    return (
        records.where(~cell.rlike(r"^\s*$"))
        .withColumn("record_header", header)
        .withColumn("packed", packed)
        .withColumn("key", F.when(header, F.get(F.split(_first_line(cell), "-", -1), 1)))
        .withColumn("field_count", (F.lit(1) + F.coalesce(F.size("more_fields"), F.lit(0))).cast("int"))
    )


def parse_reports_detailed(
    records: DataFrame,
    marker: str = HEADER_MARKER,
    packed_words: Sequence[str] = PACKED_WORDS,
    chunk_records: int = DEFAULT_CHUNK_RECORDS,
) -> DataFrame:
    """:func:`parse_reports` plus ``packed`` and ``line_count`` of the source record."""
    classified = classify_records(
        records.select("file_name", "record_no", "cell", "more_fields"), marker, packed_words
    )
    keyed = carry_forward(
        classified,
        keys=["file_name"],
        order="record_no",
        marker=F.when(F.col("record_header"), F.struct(F.col("key").alias("ip"))),
        bucket=F.floor((F.col("record_no") - F.lit(1)) / F.lit(chunk_records)),
        out="section",
    )
    lines = F.when(
        F.col("packed"),
        F.transform(F.split("cell", "\n", -1), lambda l: F.regexp_replace(l, "\r$", "")),
    ).otherwise(F.array("cell"))
    exploded = keyed.select(
        "file_name",
        "record_no",
        F.col("section.ip").alias("ip"),
        "record_header",
        "packed",
        F.size(lines).alias("line_count"),
        F.posexplode(lines).alias("line_pos", "line"),
    )
    return exploded.select(
        "file_name",
        "record_no",
        F.col("line_pos").cast("int").alias("line_pos"),
        "ip",
        "line",
        (F.col("record_header") & (F.col("line_pos") == 0)).alias("is_header"),
        "packed",
        "line_count",
    )


def parse_reports(records: DataFrame, **options) -> DataFrame:
    """Keyed lines of report records: file_name, record_no, line_pos, ip, line, is_header."""
    return parse_reports_detailed(records, **options).select(*PARSED_COLUMNS)


def batch_keys(parsed: DataFrame) -> DataFrame:
    """Distinct non-null host keys of every header in a parsed batch."""
    return parsed.where(F.col("is_header") & F.col("ip").isNotNull()).select("ip").distinct()


def delete_by_keys(target: DataFrame, keys: DataFrame, key: str = "ip") -> DataFrame:
    """Rows of ``target`` whose key equals none of ``keys``; null keys never match."""
    return target.join(keys.select(key).distinct(), on=key, how="left_anti")


def report_append(target: DataFrame, parsed: DataFrame) -> DataFrame:
    """Target plus every non-header parsed line (packed body lines and orphans too)."""
    new_rows = parsed.where(~F.col("is_header")).select("ip", "line")
    return target.select("ip", "line").unionByName(new_rows)


def report_replace(target: DataFrame, parsed: DataFrame) -> DataFrame:
    """Replace all stored lines of every host with a header in the batch by the
    batch's lines, headers included; other hosts and null keys stay."""
    inserted = parsed.where(F.col("ip").isNotNull()).select("ip", "line")
    keys = batch_keys(parsed)
    return delete_by_keys(target.select("ip", "line"), keys).unionByName(inserted)


def report_replace_in_file_order(target: DataFrame, parsed: DataFrame) -> DataFrame:
    """Apply the parsed files of a batch one after another in file-name order, each
    replacing the lines of the hosts it reports.

    Applied in order, a host ends with the lines of the last file that has a header
    for it, so one pass gives the same state: keep, per host, the rows of its last
    reporting file and replace with those.
    """
    last_file = (
        parsed.where(F.col("is_header") & F.col("ip").isNotNull())
        .groupBy("ip")
        .agg(F.max("file_name").alias("_last_file"))
    )
    latest = parsed.join(last_file, "ip").where(F.col("file_name") == F.col("_last_file"))
    return report_replace(target, latest.drop("_last_file"))


def orphan_lines(parsed: DataFrame) -> DataFrame:
    """Parsed lines under no host key; a replace load returns them instead of storing."""
    return parsed.where(F.col("ip").isNull()).select(
        "file_name", "record_no", "line_pos", "line", "is_header"
    )


def long_line_check(parsed: DataFrame, limit: int = LONG_LINE_CHARS) -> DataFrame:
    """Body lines of packed headers longer than ``limit`` characters."""
    length = F.length("line")
    return parsed.where((F.col("line_pos") > 0) & (length > limit)).select(
        "file_name", "record_no", "line_pos", "ip", "line", length.cast("int").alias("length")
    )


def wide_header_check(records: DataFrame, limit: int = WIDE_HEADER_FIELDS, **options) -> DataFrame:
    """Unpacked header records with more than ``limit`` fields."""
    classified = classify_records(records, **options)
    return classified.where(
        F.col("record_header") & ~F.col("packed") & (F.col("field_count") > limit)
    ).select("file_name", "record_no", F.col("key").alias("ip"), "field_count")


def payload_counts(parsed: DataFrame) -> DataFrame:
    """Per file: headers, distinct header keys, rows, body rows and orphan rows."""
    return parsed.groupBy("file_name").agg(
        F.count_if("is_header").alias("headers"),
        F.count_distinct(F.when(F.col("is_header"), F.col("ip"))).alias("distinct_keys"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.col("is_header")).alias("body_rows"),
        F.count_if(F.col("ip").isNull()).alias("orphan_rows"),
    )


def report_load_log(records: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per report file, the figures a loader reports: headers, distinct keys,
    output rows, long packed lines and wide unpacked headers."""
    counts = payload_counts(parsed)
    long_lines = long_line_check(parsed).groupBy("file_name").agg(F.count(F.lit(1)).alias("long_lines"))
    wide = wide_header_check(records).groupBy("file_name").agg(F.count(F.lit(1)).alias("wide_headers"))
    return (
        counts.join(long_lines, "file_name", "left")
        .join(wide, "file_name", "left")
        .select(
            "file_name", "headers", "distinct_keys", "rows",
            F.coalesce("long_lines", F.lit(0)).alias("long_lines"),
            F.coalesce("wide_headers", F.lit(0)).alias("wide_headers"),
        )
    )


def report_host_summary(parsed_detailed: DataFrame) -> DataFrame:
    """Per host: files, sections, packed sections (more than one line) and body lines."""
    keyed = parsed_detailed.where(F.col("ip").isNotNull())
    per_file = keyed.groupBy("ip", "file_name").agg(
        F.count_if("is_header").alias("sections"),
        F.count_if(F.col("is_header") & (F.col("line_count") > 1)).alias("packed_sections"),
        F.count_if(~F.col("is_header")).alias("body_lines"),
    )
    return per_file.groupBy("ip").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("sections").cast("bigint").alias("sections"),
        F.sum("packed_sections").cast("bigint").alias("packed_sections"),
        F.sum("body_lines").cast("bigint").alias("body_lines"),
    )


def duplicate_sections(parsed: DataFrame) -> DataFrame:
    """Hosts with more than one section in the same file."""
    return (
        parsed.where(F.col("is_header") & F.col("ip").isNotNull())
        .groupBy("file_name", "ip")
        .agg(F.count(F.lit(1)).alias("sections"))
        .where(F.col("sections") > 1)
    )


def _account_and_weak(weak_status: str) -> tuple[Column, Column]:
    after = F.substring_index("line", ":", -1)
    account = F.trim(F.expr("substring(line, 1, length(line) - length(substring_index(line, ':', -1)) - 1)"))
    status = F.lower(F.trim(F.substring_index(F.trim(after), " ", 1)))
    return account.alias("account"), (status == weak_status).alias("weak")


def weak_accounts_per_host(parsed: DataFrame, weak_status: str = "weak") -> DataFrame:
    """Per host: account lines, lines marked weak and distinct weak accounts.

    An account line splits at its last colon: the account before it (trimmed) and a
    status, the first word after it (lower-cased).
    """
    lines = parsed.where(
        ~F.col("is_header") & F.col("ip").isNotNull() & F.col("line").contains(":")
    )
    tagged = lines.select("ip", *_account_and_weak(weak_status))
    per_account = tagged.groupBy("ip", "account", "weak").agg(F.count(F.lit(1)).alias("n"))
    return per_account.groupBy("ip").agg(
        F.sum("n").cast("bigint").alias("lines"),
        F.sum(F.when(F.col("weak"), F.col("n")).otherwise(0)).cast("bigint").alias("weak_lines"),
        F.count_if(F.col("weak")).alias("weak_accounts"),
    )


def weak_account_changes(parsed: DataFrame, stored: DataFrame, weak_status: str = "weak") -> DataFrame:
    """Per reported host, the accounts that are weak in its ``parsed`` reports or its ``stored`` lines, and what changed.

    ``change`` is ``new`` if an account is weak only in the reports, ``closed`` if only in the store, else ``open``.
    ``stored`` must be the lines as they were before these reports are loaded.
    """

    def weak(lines: DataFrame, reported: bool) -> DataFrame:
        named = lines.where(F.col("ip").isNotNull() & F.col("line").contains(":") & ~F.col("line").contains("IPAddress"))
        return named.select("ip", *_account_and_weak(weak_status)).where("weak").select("ip", "account", F.lit(reported).alias("reported"))

    earlier = weak(stored, False).join(batch_keys(parsed), "ip", "left_semi")
    sides = weak(parsed, True).unionByName(earlier).groupBy("ip", "account").agg(
        F.bool_or("reported").alias("after"), F.bool_or(~F.col("reported")).alias("before")
    )
    change = F.when(~F.col("before"), "new").when(~F.col("after"), "closed").otherwise("open")
    return sides.select("ip", "account", change.alias("change"))


def weak_host_owners(parsed: DataFrame, register: DataFrame) -> DataFrame:
    """The owners of every host with weak accounts, and how many of its assets each has.

    A host that the register does not know has one row, without owner and with 0 assets.
    Both sides are aggregated before they meet.
    """
    weak = weak_accounts_per_host(parsed).where("weak_lines > 0").select("ip", "weak_accounts")
    owned = register.groupBy("ip", "owner").agg(F.count("*").alias("assets"))
    return weak.join(owned, "ip", "left").select("ip", "owner", F.coalesce("assets", F.lit(0)).alias("assets"), "weak_accounts")


def audit_coverage_gaps(lines: DataFrame, register: DataFrame) -> DataFrame:
    """Addresses that only the asset register or only the stored audit ``lines`` name, with their rows there."""

    def rows_of(table: DataFrame, name: str) -> DataFrame:
        return table.where("ip <> ''").groupBy("ip").agg(F.count("*").alias(name))

    both = rows_of(register, "assets").join(rows_of(lines, "lines"), "ip", "full")
    gap = F.when(F.col("lines").isNull(), "not_audited").when(F.col("assets").isNull(), "not_registered")
    return both.select("ip", gap.alias("gap"), F.coalesce("assets", F.lit(0)).alias("assets"), F.coalesce("lines", F.lit(0)).alias("lines")).where(
        "gap IS NOT NULL"
    )


def store_diff(before: DataFrame, after: DataFrame, keys: DataFrame) -> DataFrame:
    """Per key of either side (null as one key): rows before and after a load and
    whether the key was replaced, new or unchanged."""
    b = before.groupBy("ip").agg(F.count(F.lit(1)).alias("rows_before"))
    a = after.groupBy("ip").agg(F.count(F.lit(1)).alias("rows_after")).withColumnRenamed("ip", "ip_a")
    k = keys.select(F.col("ip").alias("ip_k"), F.lit(True).alias("is_key"))
    both = b.join(a, b["ip"].eqNullSafe(a["ip_a"]), "full")
    both = both.select(
        F.coalesce("ip", "ip_a").alias("ip"),
        F.coalesce("rows_before", F.lit(0)).cast("bigint").alias("rows_before"),
        F.coalesce("rows_after", F.lit(0)).cast("bigint").alias("rows_after"),
    )
    flagged = both.join(k, both["ip"] == k["ip_k"], "left")
    status = (
        F.when(F.col("is_key") & (F.col("rows_before") > 0), "replaced")
        .when(F.col("is_key"), "new")
        .otherwise("unchanged")
    )
    return flagged.select("ip", "rows_before", "rows_after", status.alias("status"))


def export_records(parsed: DataFrame) -> DataFrame:
    """Parsed lines as CSV records (file_name, record_no, line_pos, ip, line)."""
    return parsed.select(
        csv_record("file_name", "record_no", "line_pos", "ip", "line").alias("record")
    )


def resent_files(records: DataFrame, chunk_records: int = DEFAULT_CHUNK_RECORDS) -> DataFrame:
    """Pairs (file_name, copy_of) where file_name's records equal the first records
    of copy_of exactly, file_name having no more records.

    Each file's whole-content fingerprint is matched against the prefix fingerprint
    of other files at the same length (an equi-join, so only matching pairs meet),
    and every candidate is then checked record by record.
    """
    content = records.select("file_name", "record_no", "cell", "more_fields")
    fingerprint = (
        F.xxhash64("record_no", "cell", "more_fields").cast("decimal(38,0)") * F.lit(4294967296)
        + (F.hash("record_no", "cell", "more_fields").cast("decimal(38,0)") + F.lit(2147483648))
    )
    prefixed = running_sum(
        content,
        keys=["file_name"],
        order="record_no",
        value=fingerprint,
        bucket=F.floor((F.col("record_no") - F.lit(1)) / F.lit(chunk_records)),
        out="prefix",
    ).select("file_name", "record_no", "prefix")
    sizes = content.groupBy("file_name").agg(F.max("record_no").alias("n"), F.count(F.lit(1)).alias("rows"))
    whole = (
        prefixed.join(sizes, "file_name")
        .where((F.col("record_no") == F.col("n")) & (F.col("rows") == F.col("n")))
        .select(F.col("file_name").alias("a"), F.col("n"), F.col("prefix").alias("h"))
    )
    prefixes = prefixed.select(
        F.col("file_name").alias("b"), F.col("record_no").alias("n"), F.col("prefix").alias("h")
    )
    candidates = whole.join(prefixes, ["n", "h"]).where(F.col("a") != F.col("b")).select("a", "b", "n")

    rec_a = content.select(
        F.col("file_name").alias("a"), "record_no",
        F.col("cell").alias("cell_a"), F.col("more_fields").alias("more_a"),
    )
    rec_b = content.select(
        F.col("file_name").alias("b"), "record_no",
        F.col("cell").alias("cell_b"), F.col("more_fields").alias("more_b"),
    )
    checked = (
        candidates.join(rec_a, "a")
        .join(rec_b, ["b", "record_no"])
        .groupBy("a", "b", "n")
        .agg(
            F.count_if(
                F.col("cell_a").eqNullSafe(F.col("cell_b"))
                & F.col("more_a").eqNullSafe(F.col("more_b"))
            ).alias("equal")
        )
    )
    return checked.where(F.col("equal") == F.col("n")).select(
        F.col("a").alias("file_name"), F.col("b").alias("copy_of")
    )


def copied_files(records: DataFrame, chunk_records: int = DEFAULT_CHUNK_RECORDS) -> DataFrame:
    """Files whose records are the first ones of a longer file, or equal another's, with that file as ``copy_of``.

    Null and empty fields are alike. Of files with equal records the one with the greatest name is no copy.
    Each record's running hash stands for the file up to there; the longest file through each such state is
    the one that files ending there copy, so a file meets one other however many copies there are. These two
    are then compared record by record. ``record_no`` counts each file's records from 1.
    """
    fields = F.transform(F.concat(F.array("cell"), F.coalesce("more_fields", F.array().cast("array<string>"))), lambda x: F.coalesce(x, F.lit("")))
    content = records.select("file_name", "record_no", fields.alias("fields"))
    states = content
    for name, value in (("a", F.xxhash64("record_no", "fields")), ("b", F.xxhash64("fields", "record_no"))):
        states = running_sum(
            states, ["file_name"], "record_no", value.cast("decimal(38,0)"), F.floor((F.col("record_no") - 1) / chunk_records), name
        )
    sizes = content.groupBy("file_name").agg(F.count("*").alias("size"))
    states = states.drop("fields").join(sizes, "file_name")
    longest = states.groupBy("record_no", "a", "b").agg(F.max(F.struct("size", "file_name")).alias("longest"))
    ends = states.where("record_no = size").join(longest, ["record_no", "a", "b"])
    copies = ends.select("file_name", F.col("longest.file_name").alias("copy_of")).where("file_name <> copy_of")

    copied = content.join(copies, "file_name")
    source = content.select(F.col("file_name").alias("copy_of"), "record_no", F.col("fields").alias("source"))
    equal = F.coalesce(F.col("fields") == F.col("source"), F.lit(False))
    compared = copied.join(source, ["copy_of", "record_no"], "left").groupBy("file_name", "copy_of").agg(F.every(equal).alias("equal"))
    return compared.where("equal").select("file_name", "copy_of")
