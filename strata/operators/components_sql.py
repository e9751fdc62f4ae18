"""Reference SQL (DuckDB) for asset identity groups: reachability by a recursive
query over pairs of assets sharing a hostname or a non-null ip. Used by the tests."""

ASSET_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE e AS (
  SELECT a.asset_id AS a, b.asset_id AS b
  FROM asset_register a JOIN asset_register b ON a.hostname = b.hostname
  UNION
  SELECT a.asset_id, b.asset_id
  FROM asset_register a JOIN asset_register b ON a.ip = b.ip
),
r(asset_id, reach) AS (
  SELECT asset_id, asset_id FROM asset_register
  UNION
  SELECT r.asset_id, e.b FROM r JOIN e ON r.reach = e.a
),
g AS (SELECT asset_id, min(reach) AS group_id FROM r GROUP BY asset_id)
SELECT asset_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM g
"""
