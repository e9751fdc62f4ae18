"""Reference SQL (DuckDB dialect) for the watch-time reports, used by the tests to
check the Spark plans. Each constant computes the report it is named for over
views named like the tables. Dates come from integer epoch arithmetic so the
answers do not depend on a time-zone setting."""

# Normalized plays with UTC year and month; the base of most reports below.
PLAYS_CTE = """
plays AS (
  SELECT lower(trim(user_id, ' ')) AS user_id, episode_id, ts,
         coalesce(duration, 0) AS duration, device,
         CAST(year(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS INTEGER) AS year,
         CAST(month(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS INTEGER) AS month
  FROM watch_events
  WHERE user_id IS NOT NULL AND trim(user_id, ' ') <> ''
)"""

MONTHLY_SUM_SQL = f"""
WITH {PLAYS_CTE}
SELECT user_id, year, month, CAST(sum(duration) AS BIGINT) AS total
FROM plays GROUP BY user_id, year, month
"""

MONTH_NAMES_SQL = (
    "['january','february','march','april','may','june','july','august',"
    "'september','october','november','december']"
)

WATCH_TIME_REPORT_SQL = f"""
WITH {PLAYS_CTE},
m AS (SELECT user_id, year, month, CAST(sum(duration) AS BIGINT) AS total
      FROM plays GROUP BY ALL)
SELECT user_id, year,
       '{{' || string_agg('"' || {MONTH_NAMES_SQL}[month] || '":' || CAST(total AS VARCHAR), ','
                          ORDER BY month) || '}}' AS months_json
FROM m GROUP BY user_id, year
"""

NESTED_TOTALS_SQL = f"""
WITH {PLAYS_CTE},
m AS (SELECT user_id, year, month, CAST(sum(duration) AS BIGINT) AS total
      FROM plays GROUP BY ALL),
y AS (SELECT user_id, year,
       '{{' || string_agg('"' || {MONTH_NAMES_SQL}[month] || '":' || CAST(total AS VARCHAR), ','
                          ORDER BY month) || '}}' AS months_json
      FROM m GROUP BY user_id, year)
SELECT user_id,
       '{{' || string_agg('"' || CAST(year AS VARCHAR) || '":' || months_json, ',' ORDER BY year)
       || '}}' AS totals_json
FROM y GROUP BY user_id
"""

YEARLY_LABEL_SET_SQL = f"""
WITH {PLAYS_CTE},
m AS (SELECT user_id, year, month, CAST(sum(duration) AS BIGINT) AS total
      FROM plays GROUP BY ALL)
SELECT year,
       list_sort(list(DISTINCT ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct',
                                'Nov','Dec'][month] || ':' || CAST(total AS VARCHAR))) AS labels
FROM m GROUP BY year
"""

RENDER_YEAR_TEXT_SQL = f"""
WITH {PLAYS_CTE},
m AS (SELECT user_id, year, month, CAST(sum(duration) AS BIGINT) AS total
      FROM plays GROUP BY ALL),
l AS (SELECT year,
       list_sort(list(DISTINCT ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct',
                                'Nov','Dec'][month] || ':' || CAST(total AS VARCHAR))) AS labels
      FROM m GROUP BY year)
SELECT year, '{{' || lpad(CAST(year AS VARCHAR), 4, '0') || ':{{[' || array_to_string(labels, ', ')
             || ']}}}}' AS text
FROM l
"""

MONTHLY_SUM_LOCAL_TIME_SQL = """
WITH p AS (
  SELECT lower(trim(user_id, ' ')) AS user_id, coalesce(duration, 0) AS duration,
         timezone('Australia/Sydney', to_timestamp(ts)) AS local_ts
  FROM watch_events
  WHERE user_id IS NOT NULL AND trim(user_id, ' ') <> ''
)
SELECT user_id, CAST(year(local_ts) AS INTEGER) AS year, CAST(month(local_ts) AS INTEGER) AS month,
       CAST(sum(duration) AS BIGINT) AS total
FROM p GROUP BY ALL
"""

TOP_USERS_BY_MONTH_SQL = f"""
WITH {PLAYS_CTE},
m AS (SELECT user_id, year, month, CAST(sum(duration) AS BIGINT) AS total
      FROM plays GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY total DESC, user_id) AS rank
      FROM m)
SELECT year, month, CAST(rank AS INTEGER) AS rank, user_id, total FROM r WHERE rank <= 10
"""

EPISODE_MONTH_CTE = """
e AS (
  SELECT CAST(year(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS INTEGER) AS year,
         CAST(month(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS INTEGER) AS month,
         episode_id, count(*) AS plays
  FROM watch_events WHERE episode_id IS NOT NULL GROUP BY ALL
)"""

TOP_EPISODES_BY_MONTH_SQL = f"""
WITH {EPISODE_MONTH_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY plays DESC, episode_id) AS rank
      FROM e)
SELECT year, month, CAST(rank AS INTEGER) AS rank, episode_id, plays FROM r WHERE rank <= 10
"""

MONTHLY_ACTIVE_USERS_SQL = f"""
WITH {PLAYS_CTE}
SELECT year, month, count(DISTINCT user_id) AS users FROM plays GROUP BY year, month
"""

WATCH_TIME_BY_DEVICE_SQL = """
WITH p AS (
  SELECT coalesce(lower(trim(device, ' ')), 'unknown') AS device,
         CAST(year(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS INTEGER) AS year,
         CAST(month(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS INTEGER) AS month,
         lower(trim(user_id, ' ')) AS user_id, coalesce(duration, 0) AS duration
  FROM watch_events
)
SELECT device, year, month, count(*) AS plays, CAST(sum(duration) AS BIGINT) AS total,
       count(DISTINCT CASE WHEN user_id <> '' THEN user_id END) AS users
FROM p GROUP BY ALL
"""

EPISODE_POPULARITY_SQL = """
SELECT episode_id, count(*) AS plays, CAST(sum(coalesce(duration, 0)) AS BIGINT) AS total,
       count(DISTINCT CASE WHEN trim(user_id, ' ') <> '' THEN lower(trim(user_id, ' ')) END) AS users
FROM watch_events WHERE episode_id IS NOT NULL GROUP BY episode_id
"""

LATE_ROWS_BY_MONTH_SQL = """
WITH d AS (
  SELECT CAST(year(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS INTEGER) AS year,
         CAST(month(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS INTEGER) AS month,
         epoch_us(received_at) - ts * 1000000 AS delay_us
  FROM watch_events
)
SELECT year, month, count(*) AS rows,
       count(*) FILTER (WHERE delay_us > 3600000000) AS late_rows,
       CAST(floor(max(delay_us) / 1000000) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY year, month
"""

WATCH_TIME_TOTALS_BY_YEAR_SQL = f"""
WITH {PLAYS_CTE}
SELECT user_id, year, CAST(sum(duration) AS BIGINT) AS total, count(*) AS plays,
       CAST(count(DISTINCT month) AS INTEGER) AS months
FROM plays GROUP BY user_id, year
"""

WATCH_TIME_DEDUP_REPORT_SQL = f"""
WITH d AS (
  SELECT DISTINCT lower(trim(user_id, ' ')) AS user_id, episode_id, ts, duration,
         lower(trim(device, ' ')) AS device
  FROM watch_events
  WHERE user_id IS NOT NULL AND trim(user_id, ' ') <> ''
),
m AS (
  SELECT user_id,
         CAST(year(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS INTEGER) AS year,
         CAST(month(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS INTEGER) AS month,
         CAST(sum(coalesce(duration, 0)) AS BIGINT) AS total
  FROM d GROUP BY ALL
)
SELECT user_id, year,
       '{{' || string_agg('"' || {MONTH_NAMES_SQL}[month] || '":' || CAST(total AS VARCHAR), ','
                          ORDER BY month) || '}}' AS months_json
FROM m GROUP BY user_id, year
"""

VIEWING_SESSIONS_SQL = f"""
WITH {PLAYS_CTE},
s AS (SELECT user_id, ts, count(*) AS plays, sum(duration) AS total FROM plays GROUP BY ALL),
g AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY user_id ORDER BY ts) IS NULL
                       OR ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 1800
                     THEN 1 ELSE 0 END AS is_start
      FROM s),
n AS (SELECT *, sum(is_start) OVER (PARTITION BY user_id ORDER BY ts) AS session_no FROM g)
SELECT user_id, to_timestamp(min(ts)) AS session_start, to_timestamp(max(ts)) AS session_end,
       CAST(sum(plays) AS BIGINT) AS plays, CAST(sum(total) AS BIGINT) AS total
FROM n GROUP BY user_id, session_no
"""

CLEAN_CHECKED_CTE = """
c AS (
  SELECT *, CASE
      WHEN user_id IS NULL OR trim(user_id, ' ') = '' THEN 'missing_user'
      WHEN episode_id IS NULL THEN 'missing_episode'
      WHEN duration IS NULL THEN 'missing_duration'
      WHEN duration < 0 THEN 'negative_duration' END AS reason0
  FROM watch_events
),
r AS (
  SELECT *, row_number() OVER (
      PARTITION BY lower(trim(user_id, ' ')), episode_id, ts, duration, lower(trim(device, ' '))
      ORDER BY received_at, user_id, device NULLS FIRST) AS rn
  FROM c WHERE reason0 IS NULL
)"""

WATCH_EVENTS_CLEAN_SQL = f"""
WITH {CLEAN_CHECKED_CTE}
SELECT lower(trim(user_id, ' ')) AS user_id, episode_id, to_timestamp(ts) AS ts, duration,
       lower(trim(device, ' ')) AS device, received_at
FROM r WHERE rn = 1
"""

WATCH_EVENTS_QUARANTINE_SQL = f"""
WITH {CLEAN_CHECKED_CTE}
SELECT user_id, episode_id, ts, duration, device, received_at, reason0 AS reason
FROM c WHERE reason0 IS NOT NULL
UNION ALL
SELECT user_id, episode_id, ts, duration, device, received_at, 'redelivery' AS reason
FROM r WHERE rn > 1
"""

NEXT_EPISODES_SQL = f"""
WITH plays AS ({WATCH_EVENTS_CLEAN_SQL}),
steps AS (
  SELECT user_id, episode_id, lead(episode_id) OVER (PARTITION BY user_id ORDER BY ts, episode_id) AS next_episode_id
  FROM plays
),
counted AS (
  SELECT episode_id, next_episode_id, count(DISTINCT user_id) AS users
  FROM steps WHERE next_episode_id <> episode_id GROUP BY ALL
)
SELECT episode_id, CAST(rank AS INTEGER) AS rank, next_episode_id, users
FROM (SELECT *, row_number() OVER (PARTITION BY episode_id ORDER BY users DESC, next_episode_id) AS rank FROM counted)
WHERE rank <= 5
"""

VIEWER_RECOMMENDATIONS_SQL = f"""
WITH plays AS ({WATCH_EVENTS_CLEAN_SQL}),
following AS ({NEXT_EPISODES_SQL}),
seen AS (SELECT DISTINCT user_id, episode_id FROM plays),
scored AS (
  SELECT user_id, next_episode_id AS episode_id, CAST(sum(users) AS BIGINT) AS score
  FROM seen JOIN following USING (episode_id) GROUP BY ALL
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, episode_id, score
FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, episode_id) AS rank
  FROM scored ANTI JOIN seen USING (user_id, episode_id)
)
WHERE rank <= 10
"""

PEAK_CONCURRENT_PLAYS_SQL = f"""
WITH plays AS (
  SELECT CAST(epoch(ts) AS BIGINT) AS s, duration FROM ({WATCH_EVENTS_CLEAN_SQL}) WHERE duration > 0
),
steps AS (
  SELECT s, 1 AS step FROM plays
  UNION ALL SELECT s + duration, -1 FROM plays
  UNION ALL SELECT DISTINCT s - s % 86400, 0 FROM plays
),
levels AS (SELECT s, s // 86400 AS day, sum(sum(step)) OVER (ORDER BY s) AS level FROM steps GROUP BY s)
SELECT DATE '1970-01-01' + CAST(day AS INTEGER) AS day, CAST(level AS BIGINT) AS peak, to_timestamp(s) AS peak_at
FROM (SELECT *, row_number() OVER (PARTITION BY day ORDER BY level DESC, s) AS nth FROM levels)
WHERE nth = 1 AND day IN (SELECT s // 86400 FROM plays)
"""
