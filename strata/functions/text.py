"""String columns shared by the jobs: user keys, CSV field handling and line rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A double-quoted CSV field with what stands before it; a doubled quote stands for one quote. The
# possessive quantifiers keep the match from recursing once per character of a long field.
QUOTED_FIELD = r'(^|,) *"(?:[^"]++|"")*+"'
# Optional sign followed by decimal digits.
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized_key(c) -> Column:
    """Trim surrounding spaces and lower-case; used for user ids and device names."""
    return F.lower(F.trim(_col(c)))


def is_present(c) -> Column:
    """True when a normalized key is neither null nor empty."""
    col = _col(c)
    return col.isNotNull() & (col != F.lit(""))


def csv_field_count(record, spaces_before_quotes: bool = False) -> Column:
    """Number of comma-separated fields of a CSV record, commas inside quoted fields ignored.

    A quote only opens a field at its start, or behind spaces if these are allowed there."""
    pattern = QUOTED_FIELD if spaces_before_quotes else QUOTED_FIELD.replace(" *", "")
    unquoted = F.regexp_replace(_col(record), pattern, "$1")
    return F.size(F.split(unquoted, ",", -1))


def integer_or_null(text) -> Column:
    """Signed decimal integer text (spaces around ignored) as BIGINT; null if it is not one."""
    t = F.trim(_col(text))
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def csv_quote(value) -> Column:
    """Render one value as a CSV field: quoted (inner quotes doubled) when it holds a
    comma, quote, carriage return or line feed; null and empty render as nothing."""
    v = _col(value).cast("string")
    needs_quotes = v.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs_quotes, quoted).otherwise(v), F.lit(""))


def csv_record(*values) -> Column:
    """A CSV record (no terminator) of the given columns, in order."""
    return F.concat_ws(",", *[csv_quote(v) for v in values])


def plain_line(*values) -> Column:
    """Values as text joined by commas, null as empty, never quoted."""
    return F.concat_ws(",", *[F.coalesce(_col(v).cast("string"), F.lit("")) for v in values])
