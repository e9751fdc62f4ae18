"""Checks of the jobs whose answers are approximate or model-based, against
exact or brute-force computations on the same data."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.operators.components import asset_identity_groups, connected_components
from strata.plans import habits, watch
from strata.sources.tables import ASSET_REGISTER, read_table


@pytest.fixture(scope="module")
def events(spark, data_dir):
    return read_table(spark, f"{data_dir}/sf0.01", "watch_events").cache()


def test_approx_distinct_users_within_five_percent(events):
    exact = {(r.year, r.month): r.users for r in watch.monthly_active_users(events).collect()}
    approx = {(r.year, r.month): r.users for r in watch.approx_monthly_active_users(events).collect()}
    assert set(exact) == set(approx)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_tolerance(events):
    durations = defaultdict(list)
    for r in events.where(F.col("duration").isNotNull()).select(
        F.year(F.timestamp_seconds("ts")).alias("y"), F.month(F.timestamp_seconds("ts")).alias("m"), "duration"
    ).collect():
        durations[(r.y, r.m)].append(r.duration)
    got = {(r.year, r.month): r for r in watch.approx_duration_quantiles(events).collect()}
    assert set(got) == set(durations)
    for key, values in durations.items():
        values.sort()
        n = len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            value = getattr(got[key], name)
            positions = [i + 1 for i, v in enumerate(values) if v == value]
            assert positions, (key, name)
            assert min(abs(p - target) for p in positions) <= 0.01 * n, (key, name)


def test_approx_top_episodes_bounds(events):
    exact = watch.episode_month_plays(events).collect()
    per_month = defaultdict(dict)
    for r in exact:
        per_month[(r.year, r.month)][r.episode_id] = r.plays
    got = defaultdict(list)
    for r in watch.approx_top_episodes(events).collect():
        got[(r.year, r.month)].append(r)
    for key, counts in per_month.items():
        n = sum(counts.values())
        tenth = sorted(counts.values(), reverse=True)[min(9, len(counts) - 1)]
        listed = {r.episode_id for r in got[key]}
        for r in got[key]:
            assert abs(r.plays - counts[r.episode_id]) <= 0.001 * n
            assert counts[r.episode_id] >= tenth - 0.002 * n
        for episode, c in counts.items():
            if c > tenth + 0.002 * n:
                assert episode in listed


def test_forecast_matches_least_squares(events):
    monthly = defaultdict(dict)
    for r in watch.monthly_sum(events).collect():
        monthly[r.user_id][r.year * 12 + r.month - 1] = r.total
    last = max(x for months in monthly.values() for x in months)
    got = {r.user_id: r for r in habits.watch_time_forecast(events).collect()}
    assert set(got) == set(monthly)
    for user, months in list(monthly.items())[:50]:
        first = min(months)
        xs = np.arange(first, last + 1)
        ys = np.array([months.get(x, 0) for x in xs], dtype=float)
        if len(xs) > 1:
            slope, intercept = np.polyfit(xs - first, ys, 1)
            expected = max(0.0, intercept + slope * len(xs))
        else:
            expected = ys[0]
        row = got[user]
        assert abs(row.forecast_total - expected) <= 1.0
        assert row.year * 12 + row.month - 1 == last + 1


def test_clusters_cover_every_user(events):
    clusters = habits.user_viewing_clusters(events, k=3)
    rows = clusters.collect()
    users = {r.user_id for r in watch.plays(events).select("user_id").distinct().collect()}
    assert {r.user_id for r in rows} == users and len(rows) == len(users)
    assert {r.segment for r in rows} <= {0, 1, 2}


def test_components_on_a_long_chain(spark):
    # Items 0..199 linked in a chain through values shared by neighbours, plus an isolated item.
    edges = [(i, f"v{i}") for i in range(200)] + [(i + 1, f"v{i}") for i in range(199)] + [(500, "lonely")]
    df = spark.createDataFrame(edges, "item long, value string")
    found = connected_components(df)
    got = {r.item: r.component for r in found.collect()}
    assert all(got[i] == 0 for i in range(200))
    assert got[500] == 500
    # The planner's size estimate must not grow with the number of rounds.
    assert found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().bit_length() < 40


def test_identity_groups_brute_force(spark):
    # Hostnames and addresses are made up for the test.
    rows = [
        (1, "a", "10.0.0.1", None, None, None),
        (2, "b", "10.0.0.1", None, None, None),
        (3, "b", None, None, None, None),
        (4, "c", None, None, None, None),
        (5, "d", None, None, None, None),
        (6, "d", "10.0.0.9", None, None, None),
        (7, "e", "10.0.0.9", None, None, None),
    ]
    got = {r.asset_id: (r.group_id, r.group_size) for r in asset_identity_groups(spark.createDataFrame(rows, ASSET_REGISTER)).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 3), 6: (5, 3), 7: (5, 3)}


def test_frequent_items_bounds_with_few_counters(spark):
    import random

    from strata.operators.heavy_hitters import frequent_items

    rnd = random.Random(3)
    rows = []
    for g in ("a", "b"):
        for _ in range(3000):
            # item 0 is hot, a few are warm, the rest form a long tail
            item = 0 if rnd.random() < 0.3 else (rnd.randint(1, 5) if rnd.random() < 0.5 else rnd.randint(6, 2000))
            rows.append((g, item))
    df = spark.createDataFrame(rows, "g string, item long").repartition(6)
    k = 5
    got = {(r.g, r.item): r.estimate for r in frequent_items(df, ["g"], "item", k).collect()}
    for g in ("a", "b"):
        true = Counter(item for gg, item in rows if gg == g)
        n = sum(true.values())
        for item, count in true.items():
            estimate = got.get((g, item), 0)
            assert count - n / (k + 1) <= estimate <= count
            if count > n / (k + 1):
                assert (g, item) in got
