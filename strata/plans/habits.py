"""Viewing-habit segments and next-month forecasts per user.

Both start from per-user aggregates computed with partial aggregation, so the
per-user work is a fixed-size row however many plays a user has.

* Segments: a feature row per user (monthly watch time, plays per month, device
  mix, session length and frequency), standardized and clustered with Spark ML's
  distributed k-means.
* Forecast: a least-squares trend over the user's months from the first month with
  a play to the last month in the log, months without plays counting as zero. The
  sums it needs come from the months with plays plus closed forms over the range,
  so no month grid is materialized.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.text import normalized_key
from strata.plans import watch
from strata.session import require_checkpoint_root

DEVICES = ("mobile", "tv", "laptop")
FEATURES = (
    "minutes_per_month",
    "plays_per_month",
    "months_active",
    "mobile_share",
    "tv_share",
    "laptop_share",
    "other_share",
    "minutes_per_session",
    "sessions_per_month",
)


def _month_index(year, month):
    return F.col(year) * 12 + F.col(month) - 1


def user_features(events: DataFrame) -> DataFrame:
    """One row per user with the viewing-habit features."""
    plays = watch.plays(events).withColumn("device", normalized_key("device"))
    per_user = plays.groupBy("user_id").agg(
        F.sum("duration").alias("total"),
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(_month_index("year", "month")).alias("months_active"),
        *[F.count_if(F.col("device") == d).alias(f"{d}_plays") for d in DEVICES],
    )
    sessions = watch.viewing_sessions(events).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("total").alias("session_total")
    )
    joined = per_user.join(sessions, "user_id", "left")
    months = F.col("months_active").cast("double")
    known = sum((F.col(f"{d}_plays") for d in DEVICES), F.lit(0))
    return joined.select(
        "user_id",
        (F.col("total") / 60.0 / months).alias("minutes_per_month"),
        (F.col("plays") / months).alias("plays_per_month"),
        months.alias("months_active"),
        *[(F.col(f"{d}_plays") / F.col("plays")).alias(f"{d}_share") for d in DEVICES],
        ((F.col("plays") - known) / F.col("plays")).alias("other_share"),
        (F.coalesce(F.col("session_total"), F.lit(0)) / 60.0 / F.greatest(F.col("sessions"), F.lit(1))).alias(
            "minutes_per_session"
        ),
        (F.coalesce(F.col("sessions"), F.lit(0)) / months).alias("sessions_per_month"),
    )


def user_viewing_clusters(events: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Each user's segment (0 to k-1) from standardized habit features, with the features."""
    # k-means passes over the features many times: materialize them once (a reliable
    # checkpoint in the session's checkpoint folder, which also cuts the lineage).
    require_checkpoint_root(events.sparkSession)
    features = user_features(events).na.fill(0.0, list(FEATURES)).checkpoint()
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
        ]
    )
    model = pipeline.fit(features)
    return model.transform(features).select(
        "user_id", F.col("segment").cast("int").alias("segment"), *FEATURES
    )


def watch_time_forecast(events: DataFrame) -> DataFrame:
    """Per user, forecast watch time for the month after the log's last month.

    The trend is fitted over the user's month range (first play month to the log's
    last month), zeros included; a negative forecast is reported as 0.
    """
    monthly = watch.monthly_sum(events).withColumn("x", _month_index("year", "month").cast("double"))
    last_x = monthly.agg(F.max("x")).first()[0]  # one number: the log's last month
    if last_x is None:
        return monthly.sparkSession.createDataFrame(
            [], "user_id string, year int, month int, forecast_total bigint, history_months int, "
            "months_with_plays bigint"
        )
    per_user = monthly.groupBy("user_id").agg(
        F.min("x").alias("first_x"),
        F.sum("total").cast("double").alias("sy"),
        F.sum(F.col("x") * F.col("total")).cast("double").alias("sxy"),
        F.count(F.lit(1)).alias("months_with_plays"),
    )
    # Months are counted from the user's first month (t = 0 .. n-1) for stable sums.
    first = F.col("first_x")
    n = F.lit(float(last_x)) - first + 1
    st = n * (n - 1) / 2
    stt = (n - 1) * n * (2 * n - 1) / 6
    sty = F.col("sxy") - first * F.col("sy")
    denominator = n * stt - st * st
    slope = F.when(denominator > 0, (n * sty - st * F.col("sy")) / denominator).otherwise(0.0)
    intercept = (F.col("sy") - slope * st) / n
    forecast = F.greatest(F.lit(0.0), intercept + slope * n)
    target = int(last_x) + 1
    return per_user.select(
        "user_id",
        F.lit(target // 12).cast("int").alias("year"),
        F.lit(target % 12 + 1).cast("int").alias("month"),
        F.round(forecast).cast("bigint").alias("forecast_total"),
        n.cast("int").alias("history_months"),
        "months_with_plays",
    )
