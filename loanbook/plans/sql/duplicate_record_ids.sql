-- duplicate_record_ids
WITH whole AS (SELECT *, COUNT(*) AS copies FROM loan_records GROUP BY ALL),
per_id AS (SELECT id, SUM(copies) AS n_rows, COUNT(*) AS n_distinct, COUNT(DISTINCT record_ts) AS n_ts FROM whole GROUP BY id)
SELECT CAST(SUM(n_rows) AS BIGINT) AS rows, CAST(COUNT(*) AS BIGINT) AS distinct_ids,
  CAST(SUM(n_rows) - COUNT(*) AS BIGINT) AS duplicates, CAST(SUM(n_rows) - SUM(n_distinct) AS BIGINT) AS repeated_rows,
  CAST(COUNT(*) FILTER (WHERE n_ts > 1) AS BIGINT) AS multi_version_ids FROM per_id
