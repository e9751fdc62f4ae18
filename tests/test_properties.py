"""Laws that hold for any input, checked on generated inputs."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.plans import loads, reports, watch
from strata.sources.tables import WATCH_EVENTS

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

field = st.one_of(
    st.sampled_from(["", " 7 ", "12", "-3", "x1", "1.005", "99999999.99", "2020-02-29", "2021-02-29", "a,b"]),
    st.text(alphabet="ab ,\"19-.", max_size=6),
)
record = st.lists(field, min_size=1, max_size=8).map(
    lambda fields: ",".join(f'"{f.replace(chr(34), chr(34) * 2)}"' if ("," in f or '"' in f) else f for f in fields)
)


@SETTINGS
@given(st.lists(record, min_size=1, max_size=25))
def test_loaded_plus_rejected_is_read(spark, records):
    df = spark.createDataFrame(
        [("f", i + 1, r) for i, r in enumerate(records)], "file_name string, record_no bigint, record string"
    )
    existing = spark.createDataFrame([(12,)], "asset_id bigint")
    checked = loads.check_records(df, loads.ASSET_LOAD, existing)
    counts = loads.load_counts(checked).collect()[0]
    assert counts.loaded + counts.rejected == counts.records == len(records)
    assert sum(counts[c.lower()] for c in loads.REJECT_CODES) == counts.rejected
    accepted = loads.accepted_rows(checked, loads.ASSET_LOAD).collect()
    ids = [r.asset_id for r in accepted]
    assert len(ids) == len(set(ids)) and 12 not in ids


plays = st.lists(
    st.tuples(
        st.sampled_from(["u1", " U1", "u2", None, "  "]),
        st.integers(1_500_000_000, 1_650_000_000),
        st.one_of(st.none(), st.integers(-5, 5000)),
    ),
    min_size=1,
    max_size=40,
)


@SETTINGS
@given(plays)
def test_monthly_totals_add_up(spark, rows):
    events = spark.createDataFrame([(u, 1, ts, d, None, None) for u, ts, d in rows], WATCH_EVENTS)
    total = sum(r.total for r in watch.monthly_sum(events).collect())
    expected = sum(d for u, _, d in rows if u is not None and u.strip() and d is not None)
    assert total == expected


cells = st.lists(
    st.sampled_from(["IPAddress-h1", "IPAddress-h2", "IPAddress", "a:weak", "b:ok", "IPAddress-h1\n/etc/passwd x", "  "]),
    min_size=1,
    max_size=30,
)


@SETTINGS
@given(cells, st.integers(1, 7), st.integers(1, 4))
def test_parse_independent_of_chunks_and_partitions(spark, values, chunk, parts):
    records = spark.createDataFrame(
        [("f", i + 1, c, []) for i, c in enumerate(values)],
        "file_name string, record_no bigint, cell string, more_fields array<string>",
    ).repartition(parts)
    one = Counter(tuple(r) for r in reports.parse_reports(records, chunk_records=1 << 20).collect())
    other = Counter(tuple(r) for r in reports.parse_reports(records, chunk_records=chunk).collect())
    assert one == other
    target = spark.createDataFrame([("h1", "old"), (None, "x"), ("h3", "y")], "ip string, line string")
    parsed = reports.parse_reports(records, chunk_records=chunk)
    after = reports.report_replace(target, parsed)
    again = reports.report_replace(after, parsed)
    assert Counter(tuple(r) for r in after.collect()) == Counter(tuple(r) for r in again.collect())
