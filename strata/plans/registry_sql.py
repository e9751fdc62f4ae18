"""Reference SQL (DuckDB dialect) for the registry jobs, used by the tests."""

JOB_DISPATCH_SQL = """
WITH d AS (SELECT id, count(*) AS copies FROM job_registry GROUP BY id),
e AS (
  SELECT j.id, j.operation, CASE
      WHEN d.copies > 1 THEN 'duplicate_id'
      WHEN j.operation IS NULL OR j.operation NOT IN ('R', 'W', 'D') THEN 'unknown_operation'
      WHEN j.query IS NULL THEN 'missing_query' END AS error
  FROM job_registry j JOIN d ON j.id = d.id
)
SELECT id, operation, CASE
    WHEN error IS NOT NULL THEN 'error'
    WHEN operation = 'R' THEN 'read'
    WHEN operation = 'D' THEN 'statement'
    WHEN strpos(lower(id), 'refresh') > 0 THEN 'refresh'
    ELSE 'load' END AS kind, error
FROM e
"""

SAVED_QUERY_SQL = """
SELECT owner, count(*) AS assets, sum(cost) AS total_cost FROM asset_register GROUP BY owner
"""

QUERY_EXPORT_SQL = """
SELECT concat_ws(',', coalesce(CAST(asset_id AS VARCHAR), ''), coalesce(hostname, ''),
                 coalesce(ip, ''), coalesce(owner, ''), coalesce(CAST(cost AS VARCHAR), ''),
                 coalesce(CAST(commissioned AS VARCHAR), '')) AS line
FROM asset_register
"""

# Lines of the read jobs of the test registries, each taken only when its id is one
# R row with a query (the job runner refuses duplicated ids and missing queries).
REGISTRY_EXPORT_ALL_SQL = """
WITH valid AS (
  SELECT id FROM job_registry GROUP BY id
  HAVING count(*) = 1 AND min(operation) = 'R' AND count(query) = 1
)
SELECT 'RPT_WEAK_LINES' AS job_id, concat_ws(',', coalesce(ip, ''), coalesce(line, '')) AS line
FROM audit_lines WHERE line LIKE '%:weak%' AND 'RPT_WEAK_LINES' IN (SELECT id FROM valid)
UNION ALL
SELECT 'RPT_ASSETS_BY_OWNER', concat_ws(',', coalesce(owner, ''), CAST(count(*) AS VARCHAR),
                                        coalesce(CAST(sum(cost) AS VARCHAR), ''))
FROM asset_register WHERE 'RPT_ASSETS_BY_OWNER' IN (SELECT id FROM valid) GROUP BY owner
UNION ALL
SELECT 'RPT_ASSET_LIST', concat_ws(',', coalesce(CAST(asset_id AS VARCHAR), ''), coalesce(hostname, ''),
                                   coalesce(ip, ''), coalesce(owner, ''), coalesce(CAST(cost AS VARCHAR), ''),
                                   coalesce(CAST(commissioned AS VARCHAR), ''))
FROM asset_register WHERE 'RPT_ASSET_LIST' IN (SELECT id FROM valid)
UNION ALL
SELECT 'RPT_DEVICES', concat_ws(',', coalesce(device, ''), CAST(count(*) AS VARCHAR))
FROM watch_events WHERE 'RPT_DEVICES' IN (SELECT id FROM valid) GROUP BY device
UNION ALL
SELECT 'refresh_report', concat_ws(',', coalesce(hostname, ''), coalesce(owner, ''))
FROM asset_register WHERE owner IS NOT NULL AND 'refresh_report' IN (SELECT id FROM valid)
UNION ALL
SELECT ' RPT_PADDED ', CAST(count(*) AS VARCHAR) FROM watch_events
HAVING ' RPT_PADDED ' IN (SELECT id FROM valid)
"""
