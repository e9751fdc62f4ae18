"""Reference SQL (DuckDB dialect) for the asset CSV load and table changes, used by
the tests to check the Spark plans. Fields are split with a regular expression
over the record text, independently of Spark's CSV parser."""

CHECKED_CTE = r"""
r AS (
  SELECT file_name, record_no, record,
         regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,]*)', 1) AS raw
  FROM upload_records
),
f AS (
  SELECT *, list_transform(raw, lambda x: nullif(CASE WHEN starts_with(x, '"')
              THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END, '')) AS v
  FROM r
),
t AS (
  SELECT file_name, record_no, record, len(raw) AS nf,
         v[1] AS s_id, v[2] AS hostname, v[3] AS ip, v[4] AS owner, v[5] AS s_cost, v[6] AS s_date,
         CASE WHEN regexp_full_match(trim(v[1], ' '), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(v[1], ' ') AS BIGINT) END AS asset_id,
         CASE WHEN regexp_full_match(trim(v[5], ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
              THEN TRY_CAST(trim(v[5], ' ') AS DECIMAL(9,2)) END AS cost,
         CASE WHEN regexp_full_match(trim(v[6], ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(trim(v[6], ' ') AS DATE) END AS commissioned
  FROM f
),
c AS (
  SELECT *, CASE
      WHEN nf < 6 THEN 'SHORT_RECORD'
      WHEN (s_id IS NOT NULL AND asset_id IS NULL) OR (s_cost IS NOT NULL AND cost IS NULL)
           OR (s_date IS NOT NULL AND commissioned IS NULL) THEN 'BAD_VALUE'
      WHEN asset_id IS NULL OR hostname IS NULL THEN 'NULL_VALUE'
      WHEN length(hostname) > 40 THEN 'TOO_LONG' END AS code0
  FROM t
),
checked AS (
  SELECT *, CASE WHEN code0 IS NULL AND (
                   asset_id IN (SELECT asset_id FROM asset_register)
                   OR row_number() OVER (PARTITION BY asset_id, code0 IS NULL
                                         ORDER BY file_name, record_no) > 1)
                 THEN 'DUPLICATE_KEY' ELSE code0 END AS error_code
  FROM c
)"""

ASSET_CSV_LOAD_SQL = f"""
WITH {CHECKED_CTE}
SELECT asset_id, hostname, ip, owner, cost, commissioned FROM checked WHERE error_code IS NULL
"""

ASSET_LOAD_REJECTS_SQL = f"""
WITH {CHECKED_CTE}
SELECT file_name, record_no, record, error_code FROM checked WHERE error_code IS NOT NULL
"""

ASSET_LOAD_COUNTS_SQL = f"""
WITH {CHECKED_CTE}
SELECT file_name, count(*) AS records,
       count(*) FILTER (WHERE error_code IS NULL) AS loaded,
       count(*) FILTER (WHERE error_code IS NOT NULL) AS rejected,
       count(*) FILTER (WHERE error_code = 'SHORT_RECORD') AS short_record,
       count(*) FILTER (WHERE error_code = 'BAD_VALUE') AS bad_value,
       count(*) FILTER (WHERE error_code = 'NULL_VALUE') AS null_value,
       count(*) FILTER (WHERE error_code = 'TOO_LONG') AS too_long,
       count(*) FILTER (WHERE error_code = 'DUPLICATE_KEY') AS duplicate_key
FROM checked GROUP BY file_name
"""

ASSET_REGISTER_AFTER_LOAD_SQL = f"""
WITH {CHECKED_CTE}
SELECT asset_id, hostname, ip, owner, cost, commissioned FROM asset_register
UNION ALL
SELECT asset_id, hostname, ip, owner, cost, commissioned FROM checked WHERE error_code IS NULL
"""

MERGE_INTO_SQL = f"""
WITH {CHECKED_CTE},
src AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY file_name DESC, record_no DESC) AS rn
    FROM c WHERE code0 IS NULL) WHERE rn = 1
)
SELECT asset_id, hostname, ip, owner, cost, commissioned FROM asset_register
WHERE asset_id NOT IN (SELECT asset_id FROM src)
UNION ALL
SELECT asset_id, hostname, ip, owner, cost, commissioned FROM src
"""

# The five-field load: records need five fields and commissioned is never bound.
FIVE_FIELD_CHECKED_CTE = CHECKED_CTE.replace("WHEN nf < 6", "WHEN nf < 5").replace(
    "OR (s_date IS NOT NULL AND commissioned IS NULL) ", ""
)

REGISTRY_LOAD_JOB_SQL = f"""
WITH {FIVE_FIELD_CHECKED_CTE}
SELECT asset_id, hostname, ip, owner, cost, CAST(NULL AS DATE) AS commissioned
FROM checked WHERE error_code IS NULL
"""

DELETE_WHERE_SQL = """
SELECT ip, line FROM audit_lines WHERE NOT coalesce(ip IS NULL OR ip = '', false)
"""

UPDATE_WHERE_SQL = """
SELECT asset_id, hostname, ip, coalesce(owner, 'unassigned') AS owner, cost, commissioned
FROM asset_register
"""

REGISTRY_STATEMENT_JOB_SQL = """
SELECT * FROM asset_register WHERE NOT coalesce(commissioned < DATE '2017-01-01', false)
"""

REGISTRY_REFRESH_JOB_SQL = """
SELECT ip, line FROM audit_lines
UNION ALL
SELECT ip, 'IPAddress-' || ip AS line FROM asset_register WHERE ip IS NOT NULL
"""

ASSET_LOAD_LOG_SQL = f"""
WITH {CHECKED_CTE}
SELECT * FROM (
  SELECT 0 AS section, '' AS file_name, CAST(0 AS BIGINT) AS record_no, 'table: asset_register' AS line
  UNION ALL
  SELECT 1, '', 0, 'loaded: ' || count(*) FILTER (WHERE error_code IS NULL) FROM checked
  UNION ALL
  SELECT 2, '', 0, 'rejected: ' || count(*) FILTER (WHERE error_code IS NOT NULL) FROM checked
  UNION ALL
  SELECT 3, file_name, record_no, file_name || ':' || record_no || ': ' || error_code
  FROM checked WHERE error_code IS NOT NULL
)
"""

REGISTRY_MERGE_JOB_SQL = """
SELECT coalesce(t.asset_id, s.asset_id) AS asset_id,
       CASE WHEN s.asset_id IS NULL THEN t.hostname ELSE s.hostname END AS hostname,
       CASE WHEN s.asset_id IS NULL THEN t.ip ELSE s.ip END AS ip,
       coalesce(s.owner, t.owner) AS owner,
       CASE WHEN s.asset_id IS NULL THEN t.cost ELSE s.cost END AS cost,
       CASE WHEN t.asset_id IS NULL THEN s.commissioned ELSE t.commissioned END AS commissioned
FROM asset_register t FULL JOIN asset_register_staging s ON t.asset_id = s.asset_id
"""
