"""Typed plays from raw watch-log CSV lines, with malformed lines set aside.

Input is one row per physical line: ``file_name``, ``line_no``, ``line`` (see
:func:`strata.sources.files.read_lines`). Line 1 of each file is the header
``user, episode, timestamp, duration``; blank lines are skipped. Fields are
comma-separated, optionally double-quoted and trimmed; fields past four are
ignored. A line is rejected for the first of: ``short_line`` (under four fields),
``missing_user`` (empty user), ``bad_value`` (episode or timestamp not an integer,
or a duration that is neither empty nor an integer).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.calendar import epoch_to_timestamp
from strata.functions.text import csv_field_count, integer_or_null
from strata.operators.fence import fence
from strata.plans import watch
from strata.sinks import outputs

FIELDS = ("user", "episode", "timestamp", "duration")
REJECT_REASONS = ("short_line", "missing_user", "bad_value")

_FIELD_SCHEMA = ", ".join(f"{name} string" for name in FIELDS)
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "true",
    "mode": "PERMISSIVE",
}


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its typed fields and ``reason`` (null when accepted).

    Header lines (line 1) and blank lines are left out.
    """
    data = lines.where((F.col("line_no") > 1) & (F.trim("line") != ""))
    parsed = data.select(
        "file_name",
        "line_no",
        "line",
        csv_field_count("line", spaces_before_quotes=True).alias("_fields"),
        F.from_csv("line", _FIELD_SCHEMA, _CSV_OPTIONS).alias("_f"),
    )
    user = F.trim(F.col("_f.user"))
    duration_text = F.trim(F.col("_f.duration"))
    episode = integer_or_null(F.col("_f.episode"))
    ts = integer_or_null(F.col("_f.timestamp"))
    duration = integer_or_null(duration_text)
    reason = (
        F.when(F.col("_fields") < len(FIELDS), "short_line")
        .when(F.coalesce(user, F.lit("")) == "", "missing_user")
        .when(
            episode.isNull()
            | ts.isNull()
            | ((F.coalesce(duration_text, F.lit("")) != "") & duration.isNull()),
            "bad_value",
        )
    )
    classified = parsed.select(
        "file_name",
        "line_no",
        "line",
        F.lower(user).alias("user_id"),
        episode.alias("episode_id"),
        ts.alias("epoch"),
        duration.alias("duration"),
        reason.alias("reason"),
    )
    # Callers split on reason; the fence keeps that filter from repeating the parse.
    return fence(classified)


def accepted_plays(classified: DataFrame) -> DataFrame:
    """Accepted lines as typed plays."""
    return classified.where(F.col("reason").isNull()).select(
        "file_name",
        "line_no",
        "user_id",
        "episode_id",
        epoch_to_timestamp("epoch").alias("ts"),
        "duration",
    )


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Rejected lines exactly as given, with the first reason that applies."""
    return classified.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason"
    )


def as_events(classified: DataFrame) -> DataFrame:
    """Accepted lines in the viewing-log shape used by the watch-time reports."""
    return classified.where(F.col("reason").isNull()).select(
        "user_id",
        "episode_id",
        F.col("epoch").alias("ts"),
        "duration",
        F.lit(None).cast("string").alias("device"),
    )


def watch_time_report(classified: DataFrame) -> DataFrame:
    """The per-user yearly month-totals report over the accepted lines."""
    return watch.watch_time_report(as_events(classified))


def _usable() -> Column:
    return F.col("reason").isNull() & F.coalesce(F.col("duration") >= 0, F.lit(False))


def with_missing_plays(plays: DataFrame, classified: DataFrame) -> DataFrame:
    """Clean ``plays`` and, once each, the plays that only the CSV lines hold, with null device and received_at.

    Two plays are the same if user, episode, ``ts`` and duration are equal. Lines without a duration or with a
    negative one add nothing. Adding the same lines again changes nothing.
    """
    same = ["user_id", "episode_id", "ts", "duration"]
    logged = accepted_plays(classified.where(_usable())).select(*same).distinct()
    return plays.unionByName(logged.join(plays, same, "left_anti"), allowMissingColumns=True)


def unusable_lines(classified: DataFrame) -> DataFrame:
    """The lines that add no play, with the first reason that applies."""
    duration = F.when(F.col("duration").isNull(), "missing_duration").otherwise("negative_duration")
    return classified.where(~_usable()).select("file_name", "line_no", "line", F.coalesce("reason", duration).alias("reason"))


def write_backfill(plays: DataFrame, classified: DataFrame, plays_root: str, unusable_root: str) -> str:
    """Write the completed plays and the unusable lines as new versions of their tables; returns the plays' folder.

    A run that stopped leaves no complete version behind, so it can be started again.
    """
    outputs.write_new_state(unusable_lines(classified), unusable_root)
    return outputs.write_new_state(with_missing_plays(plays, classified), plays_root)
