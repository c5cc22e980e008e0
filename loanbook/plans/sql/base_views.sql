-- Shared stage over the delivered tables: current_loans, the latest version of every id.
WITH current_loans AS (
  SELECT r.*, v.versions
  FROM (SELECT * FROM loan_records
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_ts DESC) = 1) r
  JOIN (SELECT id, CAST(count(DISTINCT record_ts) AS INTEGER) AS versions
        FROM loan_records GROUP BY id) v USING (id)
)
