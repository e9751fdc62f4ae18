"""Retention, recommendations, plays at one time, weak accounts and hosts, coverage gaps, copied report files and new token keys, on small rows made up for the tests."""

from collections import Counter, defaultdict
from datetime import datetime, timezone

from strata.functions import fernet
from strata.plans import clean, report_loads, reports, watch, watch_csv
from strata.sinks import outputs
from strata.sources.tables import ASSET_REGISTER, AUDIT_LINES, REPORT_RECORDS, VAULT_TOKENS, WATCH_EVENTS, read_table

# A made-up key that protects nothing.
NEW_KEY = "bmV3IGtleSBmb3IgdGhlIHRlc3RzIG9ubHkgLi4uLi4="


def test_retention_of_a_few_viewers(spark):
    def at(*day):
        return int(datetime(*day, tzinfo=timezone.utc).timestamp())

    plays = [("Ann ", at(2023, 12, 31)), ("ann", at(2024, 2, 1)), ("ann", at(2024, 2, 1)), ("bo", at(2023, 12, 1)), ("cy", at(2024, 2, 29)), (" ", 0), (None, 0)]
    events = spark.createDataFrame([(user, 1, ts, None, None, None) for user, ts in plays], WATCH_EVENTS)
    found = {tuple(row) for row in watch.viewer_retention(events).collect()}
    assert found == {(2023, 12, 0, 2, 2), (2023, 12, 2, 2, 1), (2024, 2, 0, 1, 1)}


def test_retention_adds_up_to_active_users(spark, data_dir):
    events = read_table(spark, f"{data_dir}/sf0.001", "watch_events")
    months = defaultdict(int)
    for row in watch.viewer_retention(events).collect():
        months[divmod(row.year * 12 + row.month - 1 + row.months_later, 12)] += row.users
    assert months == {(row.year, row.month - 1): row.users for row in watch.monthly_active_users(events).collect()}


PLAYS = "user_id string, episode_id long, ts timestamp, duration long, device string, received_at timestamp"


def _plays(spark, *rows):
    """Plays given as user, episode, start in epoch seconds and duration."""
    return spark.createDataFrame([(u, e, datetime.fromtimestamp(ts, timezone.utc), d, "tv", None) for u, e, ts, d in rows], PLAYS)


def test_recommendations_leave_out_what_was_seen(spark):
    plays = _plays(spark, ("a", 1, 0, 5), ("a", 1, 9, 5), ("b", 2, 0, 5), ("b", 4, 1, 5), ("c", 7, 0, 5))
    following = spark.createDataFrame([(1, 1, 2, 5), (1, 2, 3, 4), (2, 1, 3, 2), (4, 1, 3, 3), (4, 2, 2, 9), (2, 2, 1, 5)], "episode_id long, rank int, next_episode_id long, users long")
    found = {tuple(row) for row in watch.viewer_recommendations(plays, following).collect()}
    assert found == {("a", 1, 2, 5), ("a", 2, 3, 4), ("b", 1, 1, 5), ("b", 2, 3, 5)}
    assert watch.viewer_recommendations(plays, following, top=1).count() == 2


def _times_sent(df):
    """How often the plan sends rows between tasks by a key."""
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_cleaning_sends_plays_once(spark):
    at = [datetime(2024, 1, day, tzinfo=timezone.utc) for day in (1, 2, 3)]
    rows = [("Ann ", 1, 5, 9, "TV", at[1]), ("ann", 1, 5, 9, "tv ", at[0]), ("ann", 1, 5, 9, None, at[2]), ("ann", 1, 5, None, "tv", at[0]), (" ", 1, 5, 9, "tv", at[0])]
    plays = clean.clean_plays(spark.createDataFrame(rows, WATCH_EVENTS))
    found = {tuple(row) for row in plays.selectExpr("user_id", "episode_id", "unix_seconds(ts)", "duration", "device", "day(received_at)").collect()}
    assert found == {("ann", 1, 5, 9, "tv", 1), ("ann", 1, 5, 9, None, 3)}
    assert _times_sent(plays) == 1


def test_offers_are_sent_once_for_each_viewer(spark):
    following = spark.createDataFrame([(1, 1, 2, 5)], "episode_id long, rank int, next_episode_id long, users long")
    plan = watch.viewer_recommendations(_plays(spark, ("a", 1, 0, 5)), following)._jdf.queryExecution().executedPlan().toString()
    before_offers = plan[: plan.index("Generate")]
    assert "Exchange" not in before_offers


def test_plays_at_one_time(spark):
    day = 86400
    rows = [("a", 1, 10, 10), ("b", 1, 20, 10), ("b", 2, 25, 1), ("c", 1, 5 * day - 10, 4 * day), ("d", 1, 5 * day - 5, 5), ("e", 1, 7 * day + 100, 0), ("e", 1, 8 * day + 50, 7)]
    found = [(str(row.day), row.peak, row.second) for row in watch.peak_concurrent_plays(_plays(spark, *rows)).selectExpr("*", "unix_seconds(peak_at) AS second").orderBy("day").collect()]
    assert found == [("1970-01-01", 2, 25), ("1970-01-05", 2, 5 * day - 5), ("1970-01-09", 2, 8 * day + 50)]
    late = watch.peak_concurrent_plays(_plays(spark, ("a", 1, 0, 3 * day), ("b", 1, day - 1, 1), ("b", 1, 2 * day + 9, 1), ("c", 1, day - 9, day + 10)))
    assert [(row.peak, row.second) for row in late.selectExpr("peak", "day", "unix_seconds(peak_at) AS second").orderBy("day").collect()] == [(3, day - 1), (2, 2 * day)]


def test_plays_that_only_logs_hold_are_added_once(spark, scratch):
    plays = _plays(spark, ("ann", 1, 100, 5)).unionByName(_plays(spark, ("ann", 1, 100, 5)).selectExpr("* EXCEPT (device)", "'mobile' AS device"))
    texts = ["UserId,episodeId,timestamp,duration", "ANN,1,100,5", "ann,2,200,5 ", "ann,2,200,5", "bo,1,100,", "bo,1,100,-1", "bo,1", "bo,1,100,0"]
    lines = spark.createDataFrame([(name, k, text) for name in ("a.csv", "b.csv") for k, text in enumerate(texts, 1)], "file_name string, line_no long, line string")
    classified = watch_csv.classify_lines(lines)
    written = spark.read.parquet(watch_csv.write_backfill(plays, classified, f"{scratch}/plays", f"{scratch}/unusable"))
    assert Counter((row.user_id, row.episode_id, row.duration, row.device) for row in written.collect()) == Counter(
        [("ann", 1, 5, "tv"), ("ann", 1, 5, "mobile"), ("ann", 2, 5, None), ("bo", 1, 0, None)]
    )
    assert watch_csv.with_missing_plays(written, classified).exceptAll(written).isEmpty()
    reasons = Counter((row.line_no, row.reason) for row in watch_csv.unusable_lines(classified).collect())
    assert reasons == {(5, "missing_duration"): 2, (6, "negative_duration"): 2, (7, "short_line"): 2}


def test_changes_of_weak_accounts(spark):
    lines = [("a", "IPAddress-a", True), ("a", "root: weak", False), ("a", "root: weak", False), ("a", "adm: WEAK since May", False), ("a", "ok: strong", False), ("", "IPAddress-", True)]
    parsed = spark.createDataFrame(lines, "ip string, line string, is_header boolean")
    stored = spark.createDataFrame([("a", "root:weak"), ("a", "ok:weak"), ("a", "IPAddress x: weak"), ("", "x: weak"), ("b", "x: weak"), (None, "x: weak")], AUDIT_LINES)
    found = {tuple(row) for row in reports.weak_account_changes(parsed, stored).collect()}
    assert found == {("a", "root", "open"), ("a", "adm", "new"), ("a", "ok", "closed"), ("", "x", "closed")}
    loaded = reports.report_replace(stored, parsed)
    assert {row.change for row in reports.weak_account_changes(parsed, loaded).collect()} == {"open"}


def test_owners_of_weak_hosts(spark):
    lines = [("a", "IPAddress-a", True), ("a", "root: weak", False), ("a", "adm: weak", False), ("b", "root: weak", False), ("c", "root: strong", False), ("d", "x: weak", False)]
    parsed = spark.createDataFrame(lines, "ip string, line string, is_header boolean")
    assets = [(1, "a", "red"), (2, "a", "red"), (3, "a", "blue"), (4, "b", None), (5, "c", "red"), (6, None, "red")]
    register = spark.createDataFrame([(k, None, ip, owner, None, None) for k, ip, owner in assets], ASSET_REGISTER)
    found = {tuple(row) for row in reports.weak_host_owners(parsed, register).collect()}
    assert found == {("a", "red", 2, 2), ("a", "blue", 1, 2), ("b", None, 1, 1), ("d", None, 0, 1)}


def test_addresses_known_to_one_side(spark):
    register = spark.createDataFrame([(k, None, ip, None, None, None) for k, ip in enumerate(["a", "a", "b", "", None])], ASSET_REGISTER)
    lines = spark.createDataFrame([("b", "x"), ("B", "x"), ("B", "y"), (None, "x"), ("", "x")], AUDIT_LINES)
    found = {tuple(row) for row in reports.audit_coverage_gaps(lines, register).collect()}
    assert found == {("a", "not_audited", 2, 0), ("B", "not_registered", 0, 2)}


FILES = {
    "a.csv": [("IPAddress-h1-x", []), ("root: weak", ["more"]), ("", [])],
    "b.csv": [("IPAddress-h2-x", []), ("root: weak", [])],
}


def _records(spark, files):
    rows = [(name, k, cell, more) for name, content in files.items() for k, (cell, more) in enumerate(content, 1)]
    return spark.createDataFrame(rows, REPORT_RECORDS)


def test_copied_files_name_the_longest_file(spark):
    files = FILES | {
        "start.csv": FILES["a.csv"][:2],
        "first.csv": FILES["a.csv"][:1],
        "same.csv": [("IPAddress-h1-x", None), ("root: weak", ["more"]), (None, [])],
        "other.csv": [("IPAddress-h1-x", []), ("root: weak", ["less"])],
        "late.csv": FILES["a.csv"][1:],
    }
    for chunk in (1, 1000):
        found = {tuple(row) for row in reports.copied_files(_records(spark, files), chunk).collect()}
        assert found == {("start.csv", "same.csv"), ("first.csv", "same.csv"), ("a.csv", "same.csv")}


def test_copies_change_nothing_in_a_feed_load(spark, scratch):
    stored = spark.createDataFrame([("h1", "old"), ("h3", "kept"), (None, "kept")], AUDIT_LINES)
    copies = {"c.csv": FILES["a.csv"], "d.csv": FILES["b.csv"][:1]}
    states = []
    for number, files in enumerate((FILES, FILES | copies)):
        out = f"{scratch}/{number}"
        figures = report_loads.feed_load(stored, _records(spark, files), f"{out}/state", f"{out}/orphans", f"{out}/copies")
        states.append(Counter(map(tuple, spark.read.parquet(figures["state"]).collect())))
    lines = [("h1", "IPAddress-h1-x"), ("h1", "root: weak"), ("h2", "IPAddress-h2-x"), ("h2", "root: weak"), ("h3", "kept"), (None, "kept")]
    assert states == [Counter(lines)] * 2
    listed = [row.value for row in spark.read.text(outputs.current_version_path(spark, f"{scratch}/1/copies")).collect()]
    assert sorted(listed) == ["a.csv,c.csv", "d.csv,b.csv"]


def test_new_keys_keep_the_secrets(spark, scratch):
    # a token made elsewhere, the public example of the format, with its key
    example = "gAAAAAAdwJ6wAAECAwQFBgcICQoLDA0ODy021cpGVWKZ_eEwCGM4BLLF_5CV9dOPmrhuVUPgJobwOz7JcbmrR64jVmpU4IwqDA=="
    ring = fernet.keyring(spark, {"old": "cw_0x689RpI-jtRR7oE8h_eQsKImvJapLeSbXpwF4e4=", "new": NEW_KEY})
    tokens = spark.createDataFrame([(1, "a", example), (2, "b", example), (3, "c", None), (4, "d", "no token")], VAULT_TOKENS)
    written = outputs.write_new_state(fernet.rekey(tokens, "token", ring, "old", "new"), scratch)
    first = spark.read.parquet(written)
    rows = {row.secret_id: row for row in first.collect()}
    assert [rows[k].rekeyed for k in (1, 2, 3, 4)] == [True, True, False, False]
    assert len({example, rows[1].token, rows[2].token}) == 3 and (rows[3].token, rows[4].token) == (None, "no token")
    opened = {row.secret_id: row.plaintext for row in fernet.decrypt_column(first, "token", ring, "new").collect()}
    assert opened == {1: "hello", 2: "hello", 3: None, 4: None}
    again = fernet.rekey(first.drop("rekeyed"), "token", ring, "old", "new")
    assert {row.secret_id: row.token for row in again.collect()} == {k: row.token for k, row in rows.items()}
