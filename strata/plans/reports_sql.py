"""Reference SQL (DuckDB dialect) for the report jobs, used by the tests to check
the Spark plans. The parse here uses a plain per-file window, the simplest
statement of the section rule."""

PARSED_CTE = r"""
c AS (
  SELECT file_name, record_no, cell, more_fields,
         strpos(cell, 'IPAddress') > 0 AS hdr,
         string_split(cell, '-')[2] AS tok2,
         regexp_replace(split_part(cell, chr(10), 1), '\r$', '') AS first_line
  FROM report_records
  WHERE NOT regexp_matches(cell, '^[ \t\n\r\f\v]*$')
),
k AS (
  SELECT *, CASE WHEN hdr THEN string_split(first_line, '-')[2] END AS key,
         hdr AND coalesce(strpos(tok2, 'passwd') > 0 OR strpos(tok2, 'shadow') > 0, false) AS packed
  FROM c
),
s AS (
  SELECT *, last_value(CASE WHEN hdr THEN {'ip': key} END IGNORE NULLS)
              OVER (PARTITION BY file_name ORDER BY record_no
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS section,
         CASE WHEN packed
              THEN list_transform(string_split(cell, chr(10)), lambda x: regexp_replace(x, '\r$', ''))
              ELSE [cell] END AS lines
  FROM k
),
e AS (
  SELECT file_name, record_no, section.ip AS ip, hdr, packed, len(lines) AS line_count, lines,
         unnest(range(len(lines))) AS pos
  FROM s
),
parsed AS (
  SELECT file_name, record_no, CAST(pos AS INTEGER) AS line_pos, ip, lines[pos + 1] AS line,
         hdr AND pos = 0 AS is_header, packed, line_count
  FROM e
)"""

REPORT_PARSE_SQL = f"""
WITH {PARSED_CTE}
SELECT file_name, record_no, line_pos, ip, line, is_header FROM parsed
"""

REPORT_APPEND_SQL = f"""
WITH {PARSED_CTE}
SELECT ip, line FROM audit_lines
UNION ALL
SELECT ip, line FROM parsed WHERE NOT is_header
"""

DELETE_BY_KEYS_SQL = f"""
WITH {PARSED_CTE},
keys AS (SELECT DISTINCT ip FROM parsed WHERE is_header AND ip IS NOT NULL)
SELECT ip, line FROM audit_lines a
WHERE a.ip IS NULL OR NOT EXISTS (SELECT 1 FROM keys WHERE keys.ip = a.ip)
"""

REPORT_REPLACE_SQL = f"""
WITH {PARSED_CTE},
keys AS (SELECT DISTINCT ip FROM parsed WHERE is_header AND ip IS NOT NULL)
SELECT ip, line FROM audit_lines a
WHERE a.ip IS NULL OR NOT EXISTS (SELECT 1 FROM keys WHERE keys.ip = a.ip)
UNION ALL
SELECT ip, line FROM parsed WHERE ip IS NOT NULL
"""

REPORT_ORPHAN_LINES_SQL = f"""
WITH {PARSED_CTE}
SELECT file_name, record_no, line_pos, line, is_header FROM parsed WHERE ip IS NULL
"""

LONG_LINE_CHECK_SQL = f"""
WITH {PARSED_CTE}
SELECT file_name, record_no, line_pos, ip, line, CAST(length(line) AS INTEGER) AS length
FROM parsed WHERE line_pos > 0 AND length(line) > 50
"""

WIDE_HEADER_CHECK_SQL = f"""
WITH {PARSED_CTE}
SELECT file_name, record_no, key AS ip, CAST(1 + len(more_fields) AS INTEGER) AS field_count
FROM k WHERE hdr AND NOT packed AND 1 + len(more_fields) > 50
"""

PAYLOAD_COUNTS_SQL = f"""
WITH {PARSED_CTE}
SELECT file_name,
       count(*) FILTER (WHERE is_header) AS headers,
       count(DISTINCT CASE WHEN is_header THEN ip END) AS distinct_keys,
       count(*) AS rows,
       count(*) FILTER (WHERE NOT is_header) AS body_rows,
       count(*) FILTER (WHERE ip IS NULL) AS orphan_rows
FROM parsed GROUP BY file_name
"""

REPORT_HOST_SUMMARY_SQL = f"""
WITH {PARSED_CTE}
SELECT ip, count(DISTINCT file_name) AS files,
       count(*) FILTER (WHERE is_header) AS sections,
       count(*) FILTER (WHERE is_header AND line_count > 1) AS packed_sections,
       count(*) FILTER (WHERE NOT is_header) AS body_lines
FROM parsed WHERE ip IS NOT NULL GROUP BY ip
"""

REPORT_DUPLICATE_SECTIONS_SQL = f"""
WITH {PARSED_CTE}
SELECT file_name, ip, count(*) AS sections
FROM parsed WHERE is_header AND ip IS NOT NULL
GROUP BY file_name, ip HAVING count(*) > 1
"""

WEAK_ACCOUNTS_PER_HOST_SQL = f"""
WITH {PARSED_CTE},
l AS (
  SELECT ip, line,
         string_split(line, ':')[-1] AS after
  FROM parsed WHERE NOT is_header AND ip IS NOT NULL AND strpos(line, ':') > 0
),
t AS (
  SELECT ip, trim(left(line, length(line) - length(after) - 1), ' ') AS account,
         lower(trim(split_part(trim(after, ' '), ' ', 1), ' ')) = 'weak' AS weak
  FROM l
)
SELECT ip, count(*) AS lines, count(*) FILTER (WHERE weak) AS weak_lines,
       count(DISTINCT CASE WHEN weak THEN account END) AS weak_accounts
FROM t GROUP BY ip
"""

AUDIT_STORE_DIFF_SQL = f"""
WITH {PARSED_CTE},
keys AS (SELECT DISTINCT ip FROM parsed WHERE is_header AND ip IS NOT NULL),
after AS (
  SELECT ip, line FROM audit_lines a
  WHERE a.ip IS NULL OR NOT EXISTS (SELECT 1 FROM keys WHERE keys.ip = a.ip)
  UNION ALL
  SELECT ip, line FROM parsed WHERE ip IS NOT NULL
),
b AS (SELECT ip, count(*) AS n FROM audit_lines GROUP BY ip),
af AS (SELECT ip, count(*) AS n FROM after GROUP BY ip),
j AS (
  SELECT coalesce(b.ip, af.ip) AS ip, coalesce(b.n, 0) AS rows_before, coalesce(af.n, 0) AS rows_after
  FROM b FULL OUTER JOIN af ON b.ip IS NOT DISTINCT FROM af.ip
)
SELECT j.ip, rows_before, rows_after,
       CASE WHEN keys.ip IS NOT NULL AND rows_before > 0 THEN 'replaced'
            WHEN keys.ip IS NOT NULL THEN 'new' ELSE 'unchanged' END AS status
FROM j LEFT JOIN keys ON j.ip = keys.ip
"""

RESENT_REPORT_FILES_SQL = """
WITH n AS (SELECT file_name, count(*) AS n FROM report_records GROUP BY file_name),
pairs AS (
  SELECT a.file_name AS a, b.file_name AS b, a.n
  FROM n a JOIN n b ON a.file_name <> b.file_name AND a.n <= b.n
),
eq AS (
  SELECT p.a, p.b, p.n, count(*) AS equal
  FROM pairs p
  JOIN report_records ra ON ra.file_name = p.a
  JOIN report_records rb ON rb.file_name = p.b AND rb.record_no = ra.record_no
  WHERE ra.cell IS NOT DISTINCT FROM rb.cell AND ra.more_fields IS NOT DISTINCT FROM rb.more_fields
  GROUP BY ALL
)
SELECT a AS file_name, b AS copy_of FROM eq WHERE equal = n
"""

DELIMITED_EXPORT_QUOTED_SQL = f"""
WITH {PARSED_CTE},
v AS (
  SELECT [file_name, CAST(record_no AS VARCHAR), CAST(line_pos AS VARCHAR), ip, line] AS vals
  FROM parsed
)
SELECT array_to_string(list_transform(vals, lambda x: CASE
         WHEN x IS NULL THEN ''
         WHEN regexp_matches(x, '[,"\\r\\n]') THEN '"' || replace(x, '"', '""') || '"'
         ELSE x END), ',') AS record
FROM v
"""

REPORT_LOAD_LOG_SQL = f"""
WITH {PARSED_CTE},
fc AS (
  SELECT file_name, count(*) FILTER (WHERE is_header) AS headers,
         count(DISTINCT CASE WHEN is_header THEN ip END) AS distinct_keys, count(*) AS rows,
         count(*) FILTER (WHERE line_pos > 0 AND length(line) > 50) AS long_lines
  FROM parsed GROUP BY file_name
),
w AS (
  SELECT file_name, count(*) AS wide_headers FROM k
  WHERE hdr AND NOT packed AND 1 + len(more_fields) > 50 GROUP BY file_name
)
SELECT fc.file_name, headers, distinct_keys, rows, long_lines, coalesce(wide_headers, 0) AS wide_headers
FROM fc LEFT JOIN w ON fc.file_name = w.file_name
"""

WEAK_ACCOUNT_CHANGES_SQL = f"""
WITH {PARSED_CTE},
l AS (
  SELECT ip, line, true AS reported FROM parsed
  UNION ALL
  SELECT ip, line, false FROM audit_lines WHERE ip IN (SELECT ip FROM parsed WHERE is_header AND ip IS NOT NULL)
),
t AS (
  SELECT ip, reported, string_split(line, ':')[-1] AS after, line FROM l
  WHERE ip IS NOT NULL AND strpos(line, ':') > 0 AND strpos(line, 'IPAddress') = 0
),
w AS (
  SELECT ip, trim(left(line, length(line) - length(after) - 1), ' ') AS account, reported
  FROM t WHERE lower(split_part(trim(after, ' '), ' ', 1)) = 'weak'
)
SELECT ip, account, CASE WHEN bool_and(reported) THEN 'new' WHEN bool_or(reported) THEN 'open' ELSE 'closed' END AS change
FROM w GROUP BY ip, account
"""
