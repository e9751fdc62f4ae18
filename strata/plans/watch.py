"""Watch-time reporting over the viewing log.

Every report starts from :func:`plays`, which normalizes the user key and derives
the UTC calendar year and month of each play. Totals are pre-aggregated per
``(user, year, month)`` with map-side partial aggregation, so a user holding a large
share of the log never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.calendar import (
    epoch_to_timestamp,
    local_wall_time,
    month_abbreviation,
    month_name,
    utc_month,
    utc_year,
)
from strata.functions.text import is_present, normalized_key
from strata.operators.heavy_hitters import frequent_items
from strata.operators.ordered import top_n_per_group

SESSION_GAP_SECONDS = 1800
LATE_AFTER_SECONDS = 3600


def plays(events: DataFrame) -> DataFrame:
    """Plays with a usable user: ``user_id`` normalized, UTC ``year``/``month``,
    ``duration`` with null counted as 0."""
    return (
        events.select(
            normalized_key("user_id").alias("user_id"),
            "episode_id",
            "ts",
            F.coalesce(F.col("duration"), F.lit(0)).alias("duration"),
            "device",
        )
        .where(is_present("user_id"))
        .withColumn("year", utc_year("ts"))
        .withColumn("month", utc_month("ts"))
    )


def monthly_sum(events: DataFrame) -> DataFrame:
    """Total duration per user and UTC calendar month; repeated rows count each time."""
    return (
        plays(events)
        .groupBy("user_id", "year", "month")
        .agg(F.sum("duration").cast("bigint").alias("total"))
    )


def viewer_retention(events: DataFrame) -> DataFrame:
    """How many of the viewers who began in each UTC month watched again in each later one.

    A viewer belongs to the month of the earliest play. Each task reduces its plays to a set of
    months per viewer, so one shuffle by viewer carries one small row for each.
    """
    number = F.col("year") * 12 + F.col("month") - 1
    months = plays(events).groupBy("user_id").agg(F.collect_set(number).alias("months"))
    first = F.array_min("months").alias("first")
    active = months.select(first, F.explode("months").alias("month")).groupBy("first", "month").agg(F.count("*").alias("users"))
    begun = active.where("month = first").select("first", F.col("users").alias("cohort_users"))
    return active.join(begun, "first").select(
        F.expr("int(first div 12)").alias("year"),
        F.expr("int(first % 12 + 1)").alias("month"),
        F.expr("int(month - first)").alias("months_later"),
        "cohort_users",
        "users",
    )


def monthly_sum_local_time(events: DataFrame, zone: str = "Australia/Sydney") -> DataFrame:
    """As :func:`monthly_sum` with year and month taken in time zone ``zone``."""
    local = plays(events).withColumn("_local", local_wall_time("ts", zone))
    return (
        local.groupBy(
            "user_id",
            F.year("_local").cast("int").alias("year"),
            F.month("_local").cast("int").alias("month"),
        )
        .agg(F.sum("duration").cast("bigint").alias("total"))
    )


def months_json(month: Column | str = "month", total: Column | str = "total") -> Column:
    """Aggregate: a JSON object of month name -> total, months in calendar order.

    Use inside ``groupBy(...).agg``; a group holds at most twelve months.
    """
    m = F.col(month) if isinstance(month, str) else month
    t = F.col(total) if isinstance(total, str) else total
    entries = F.array_sort(F.collect_list(F.struct(m.alias("m"), t.alias("t"))))
    body = F.array_join(
        F.transform(
            entries,
            lambda e: F.concat(F.lit('"'), month_name(e["m"]), F.lit('":'), e["t"].cast("string")),
        ),
        ",",
    )
    return F.concat(F.lit("{"), body, F.lit("}"))


def watch_time_report_from_monthly(monthly: DataFrame) -> DataFrame:
    """Per user and year, the month totals as a JSON object."""
    return monthly.groupBy("user_id", "year").agg(months_json().alias("months_json"))


def watch_time_report(events: DataFrame) -> DataFrame:
    """Per user and UTC calendar year, time watched in each month as JSON."""
    return watch_time_report_from_monthly(monthly_sum(events))


def nested_totals(events: DataFrame) -> DataFrame:
    """Per user, all totals as one JSON document: year -> month name -> total."""
    yearly = watch_time_report(events)
    entries = F.array_sort(F.collect_list(F.struct("year", "months_json")))
    body = F.array_join(
        F.transform(
            entries,
            lambda e: F.concat(F.lit('"'), e["year"].cast("string"), F.lit('":'), e["months_json"]),
        ),
        ",",
    )
    return yearly.groupBy("user_id").agg(
        F.concat(F.lit("{"), body, F.lit("}")).alias("totals_json")
    )


def yearly_label_set(events: DataFrame) -> DataFrame:
    """Per year, the distinct ``Mon:total`` labels of all user-month totals, sorted.

    Labels are de-duplicated by a distributed ``distinct`` before they are gathered,
    so only the distinct labels of a year meet in one row.
    """
    labels = (
        monthly_sum(events)
        .select(
            "year",
            F.concat(month_abbreviation("month"), F.lit(":"), F.col("total").cast("string")).alias(
                "label"
            ),
        )
        .distinct()
    )
    return labels.groupBy("year").agg(F.array_sort(F.collect_list("label")).alias("labels"))


def render_year_text(label_sets: DataFrame) -> DataFrame:
    """One line per year, e.g. ``{2020:{[Jul:550, Jun:4556, May:5700]}}``."""
    return label_sets.select(
        "year",
        F.concat(
            F.lit("{"),
            F.lpad(F.col("year").cast("string"), 4, "0"),
            F.lit(":{["),
            F.array_join(F.array_sort("labels"), ", "),
            F.lit("]}}"),
        ).alias("text"),
    )


def top_users_by_month(events: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` heaviest viewers per month by total, ties by user id."""
    ranked = top_n_per_group(
        monthly_sum(events), ["year", "month"], [F.desc("total"), F.asc("user_id")], n
    )
    return ranked.select("year", "month", F.col("rank").cast("int"), "user_id", "total")


def episode_month_plays(events: DataFrame) -> DataFrame:
    """Play count per UTC month and episode (null episodes ignored, all rows count)."""
    return (
        events.where(F.col("episode_id").isNotNull())
        .groupBy(utc_year("ts").alias("year"), utc_month("ts").alias("month"), "episode_id")
        .agg(F.count(F.lit(1)).alias("plays"))
    )


def top_episodes_by_month(events: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most played episodes per month, ties by episode id."""
    ranked = top_n_per_group(
        episode_month_plays(events), ["year", "month"], [F.desc("plays"), F.asc("episode_id")], n
    )
    return ranked.select("year", "month", F.col("rank").cast("int"), "episode_id", "plays")


def monthly_active_users(events: DataFrame) -> DataFrame:
    """Exact distinct viewers per UTC month."""
    per_user = plays(events).select("year", "month", "user_id").distinct()
    return per_user.groupBy("year", "month").agg(F.count(F.lit(1)).alias("users"))


def monthly_user_sketches(events: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per UTC month, a mergeable HyperLogLog sketch of the viewers.

    Sketches can be stored and combined across months or partitions with
    ``hll_union_agg``; lg_k 14 gives a standard error under 1%.
    """
    return plays(events).groupBy("year", "month").agg(
        F.hll_sketch_agg("user_id", lg_k).alias("users_sketch")
    )


def approx_monthly_active_users(events: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct viewers per UTC month from a HyperLogLog sketch."""
    return monthly_user_sketches(events, lg_k).select(
        "year", "month", F.hll_sketch_estimate("users_sketch").cast("double").alias("users")
    )


def monthly_duration_sketches(events: DataFrame, k: int = 2000) -> DataFrame:
    """Per UTC month, a mergeable KLL quantile sketch of non-null durations."""
    return (
        events.where(F.col("duration").isNotNull())
        .groupBy(utc_year("ts").alias("year"), utc_month("ts").alias("month"))
        .agg(F.kll_sketch_agg_bigint("duration", k).alias("duration_sketch"))
    )


def approx_duration_quantiles(events: DataFrame, k: int = 2000) -> DataFrame:
    """Approximate p50, p90 and p99 of play duration per UTC month (KLL sketch)."""
    sketches = monthly_duration_sketches(events, k)
    return sketches.select(
        "year",
        "month",
        *[
            F.kll_sketch_get_quantile_bigint("duration_sketch", F.lit(q)).cast("bigint").alias(name)
            for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))
        ],
    )


def approx_top_episodes(events: DataFrame, n: int = 10, counters: int = 2000) -> DataFrame:
    """Trending list: the ``n`` most played episodes per month, estimated from
    bounded per-task summaries (see strata.operators.heavy_hitters).

    With ``counters`` per month, an estimate is at most plays / (counters + 1) below
    the true count, so 2000 counters keep it within 0.0005 of a month's plays.
    """
    plays_by_month = events.where(F.col("episode_id").isNotNull()).select(
        utc_year("ts").alias("year"), utc_month("ts").alias("month"), "episode_id"
    )
    estimates = frequent_items(plays_by_month, ["year", "month"], "episode_id", counters)
    ranked = top_n_per_group(
        estimates, ["year", "month"], [F.desc("estimate"), F.asc("episode_id")], n
    )
    return ranked.select(
        "year", "month", F.col("rank").cast("int"), "episode_id", F.col("estimate").cast("bigint").alias("plays")
    )


def watch_time_by_device(events: DataFrame) -> DataFrame:
    """Monthly plays, watch time and distinct viewers per normalized device."""
    per_user = (
        events.select(
            F.coalesce(normalized_key("device"), F.lit("unknown")).alias("device"),
            utc_year("ts").alias("year"),
            utc_month("ts").alias("month"),
            normalized_key("user_id").alias("user_id"),
            F.coalesce(F.col("duration"), F.lit(0)).alias("duration"),
        )
        .groupBy("device", "year", "month", "user_id")
        .agg(F.count(F.lit(1)).alias("plays"), F.sum("duration").alias("total"))
    )
    return per_user.groupBy("device", "year", "month").agg(
        F.sum("plays").cast("bigint").alias("plays"),
        F.sum("total").cast("bigint").alias("total"),
        F.count(F.when(is_present("user_id"), F.lit(1))).cast("bigint").alias("users"),
    )


def episode_popularity(events: DataFrame) -> DataFrame:
    """Per episode: plays, total duration (null as 0) and distinct viewers."""
    per_user = (
        events.where(F.col("episode_id").isNotNull())
        .select(
            "episode_id",
            normalized_key("user_id").alias("user_id"),
            F.coalesce(F.col("duration"), F.lit(0)).alias("duration"),
        )
        .groupBy("episode_id", "user_id")
        .agg(F.count(F.lit(1)).alias("plays"), F.sum("duration").alias("total"))
    )
    return per_user.groupBy("episode_id").agg(
        F.sum("plays").cast("bigint").alias("plays"),
        F.sum("total").cast("bigint").alias("total"),
        F.count(F.when(is_present("user_id"), F.lit(1))).cast("bigint").alias("users"),
    )


def late_rows_by_month(events: DataFrame, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per UTC month of play: rows, rows delayed over ``late_after`` seconds, and the
    longest delay in whole seconds (rounded down)."""
    delay_us = F.unix_micros("received_at") - F.col("ts") * F.lit(1_000_000)
    per_row = events.select(
        utc_year("ts").alias("year"), utc_month("ts").alias("month"), delay_us.alias("delay_us")
    )
    max_us = F.max("delay_us")
    return per_row.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("delay_us") > F.lit(late_after * 1_000_000), F.lit(1))).alias(
            "late_rows"
        ),
        ((max_us - F.pmod(max_us, F.lit(1_000_000))) / F.lit(1_000_000))
        .cast("bigint")
        .alias("max_delay_seconds"),
    )


def watch_time_totals_by_year(events: DataFrame) -> DataFrame:
    """Per user and UTC year: total duration, plays and months with plays."""
    monthly = (
        plays(events)
        .groupBy("user_id", "year", "month")
        .agg(F.sum("duration").alias("total"), F.count(F.lit(1)).alias("plays"))
    )
    return monthly.groupBy("user_id", "year").agg(
        F.sum("total").cast("bigint").alias("total"),
        F.sum("plays").cast("bigint").alias("plays"),
        F.count(F.lit(1)).cast("int").alias("months"),
    )


def distinct_plays(events: DataFrame) -> DataFrame:
    """Events with re-deliveries collapsed: rows equal in normalized user, episode,
    ts, duration and normalized device count once (received_at ignored)."""
    return events.select(
        normalized_key("user_id").alias("user_id"),
        "episode_id",
        "ts",
        "duration",
        normalized_key("device").alias("device"),
    ).distinct()


def watch_time_dedup_report(events: DataFrame) -> DataFrame:
    """The yearly month-totals report with each re-delivered play counted once."""
    return watch_time_report(distinct_plays(events))


def viewing_sessions(
    events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS, bucket_seconds: int = 86400
) -> DataFrame:
    """Split each user's plays into sessions where play starts are over ``gap_seconds``
    apart; one row per session with its first and last start, plays and total.

    Plays are first collapsed to one row per ``(user, ts)``, so a bucket of
    ``bucket_seconds`` holds at most that many rows however heavy the user. Session
    starts inside a bucket come from one window pass over the bucket; a small
    per-bucket summary (first and last start, latest local session start) carries
    starts across buckets with one window per user over that summary.
    """
    starts = (
        plays(events)
        .groupBy("user_id", "ts")
        .agg(F.count(F.lit(1)).alias("plays"), F.sum("duration").alias("total"))
        .withColumn("_bucket", F.floor(F.col("ts") / F.lit(bucket_seconds)))
    )
    in_bucket = Window.partitionBy("user_id", "_bucket").orderBy("ts")
    running = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.lag("ts").over(in_bucket)
    local = starts.withColumn(
        "_local_start", F.when(prev.isNotNull() & (F.col("ts") - prev > gap_seconds), F.col("ts"))
    ).withColumn("_last_local", F.last("_local_start", ignorenulls=True).over(running))

    buckets = local.groupBy("user_id", "_bucket").agg(
        F.min("ts").alias("_first_ts"), F.max("ts").alias("_last_ts"), F.max("_local_start").alias("_bucket_local")
    )
    by_user = Window.partitionBy("user_id").orderBy("_bucket")
    first_is_start = F.lag("_last_ts").over(by_user).isNull() | (
        F.col("_first_ts") - F.lag("_last_ts").over(by_user) > gap_seconds
    )
    summary = buckets.withColumn("_first_is_start", first_is_start).withColumn(
        "_bucket_last_start",
        F.coalesce("_bucket_local", F.when(F.col("_first_is_start"), F.col("_first_ts"))),
    )
    summary = summary.select(
        "user_id",
        "_bucket",
        "_first_ts",
        "_first_is_start",
        F.last("_bucket_last_start", ignorenulls=True)
        .over(by_user.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry"),
    )
    session_start = F.coalesce(
        F.col("_last_local"), F.when(F.col("_first_is_start"), F.col("_first_ts")), F.col("_carry")
    )
    marked = local.join(summary, ["user_id", "_bucket"]).withColumn("start", session_start)
    return (
        marked.groupBy("user_id", "start")
        .agg(
            F.max("ts").alias("end"),
            F.sum("plays").cast("bigint").alias("plays"),
            F.sum("total").cast("bigint").alias("total"),
        )
        .select(
            "user_id",
            epoch_to_timestamp("start").alias("session_start"),
            epoch_to_timestamp("end").alias("session_end"),
            "plays",
            "total",
        )
    )


def next_episodes(plays: DataFrame, top: int = 5) -> DataFrame:
    """For every episode, the ``top`` episodes that most users played directly after it.

    ``plays`` are clean plays, taken by ``ts`` and then episode. Each user's days are ordered
    apart, and only the first and last play of a day take part in joining days, so a user with
    very many plays is spread over tasks.
    """
    in_day = Window.partitionBy("user_id", "day").orderBy("ts", "episode_id")
    placed = plays.select("user_id", "episode_id", "ts", F.to_date("ts").alias("day")).select(
        "user_id", "day", "episode_id",
        F.lead("episode_id").over(in_day).alias("next_episode_id"),
        F.lag("episode_id").over(in_day).isNull().alias("opens"),
    )
    closes = F.col("next_episode_id").isNull()
    over_days = Window.partitionBy("user_id").orderBy("day", closes)
    edges = placed.where(F.col("opens") | closes).withColumn("following", F.lead("episode_id").over(over_days))
    steps = placed.where(~closes).select("user_id", "episode_id", "next_episode_id").unionByName(
        edges.where(closes).select("user_id", "episode_id", F.col("following").alias("next_episode_id"))
    )
    followed = steps.where("next_episode_id <> episode_id").distinct()
    users = followed.groupBy("episode_id", "next_episode_id").agg(F.count("*").alias("users"))
    best = Window.partitionBy("episode_id").orderBy(F.desc("users"), "next_episode_id")
    ranked = users.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("episode_id", "rank", "next_episode_id", "users")


def viewer_recommendations(plays: DataFrame, following: DataFrame, top: int = 10) -> DataFrame:
    """For every viewer, the ``top`` episodes not seen yet that most viewers went on to after episodes this viewer has seen.

    ``plays`` are clean plays and ``following`` is the result of ``next_episodes`` over them. An episode's score
    adds up the ``users`` of all rows that lead to it from a seen episode.
    """
    onward = following.groupBy("episode_id").agg(
        F.collect_list(F.struct(F.col("next_episode_id").alias("episode_id"), F.col("users").alias("score"))).alias("onward")
    )
    # sent to the viewer's task before the offers are unfolded, each of which would repeat the viewer
    seen = plays.select("user_id", "episode_id").distinct().join(onward, "episode_id", "left").repartition("user_id")
    # a seen episode takes part without a score, which rules it out below without another join
    itself = F.array(F.struct("episode_id", F.lit(None).cast("long").alias("score")))
    offers = seen.select("user_id", F.inline(F.concat(itself, F.coalesce("onward", F.array()))))
    scored = offers.groupBy("user_id", "episode_id").agg(F.sum("score").alias("score"), F.bool_or(F.col("score").isNull()).alias("seen"))
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "episode_id")
    ranked = scored.where(~F.col("seen")).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("user_id", "rank", "episode_id", "score")


def peak_concurrent_plays(plays: DataFrame) -> DataFrame:
    """For every UTC day on which a clean play starts, the most plays that ran at one time, and the first second they did.

    A play runs from ``ts`` for ``duration`` seconds, its end excluded, over as many days as it lasts. Starts and ends are
    added up per second before they are put in order, so a day holds at most 86,400 rows whatever the traffic;
    plays still running at midnight are carried over from one row per day.
    """
    start = F.unix_seconds("ts")
    midnight = start - F.pmod(start, F.lit(86400))
    steps = F.array(*[F.struct(at.alias("second"), F.lit(step).alias("step")) for at, step in ((start, 1), (start + F.col("duration"), -1), (midnight, 0))])
    changes = plays.where("duration > 0").select(F.inline(steps)).groupBy("second").agg(
        F.sum("step").alias("net"), F.bool_or(F.col("step") == 0).alias("opens")
    )
    changes = changes.withColumn("day", F.floor(F.col("second") / 86400).cast("int"))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = changes.groupBy("day").agg(F.sum("net").alias("net"), F.bool_or("opens").alias("opens"))
    days = days.select("day", "opens", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("carried")).where("opens")
    running = F.sum("net").over(Window.partitionBy("day").orderBy("second"))
    levels = changes.select("day", "second", running.alias("running"))
    peaks = levels.groupBy("day").agg(F.max(F.struct("running", (-F.col("second")).alias("before"))).alias("top"))
    return peaks.join(days, "day").select(
        F.date_from_unix_date("day").alias("day"),
        (F.col("top.running") + F.col("carried")).alias("peak"),
        epoch_to_timestamp(-F.col("top.before")).alias("peak_at"),
    )
