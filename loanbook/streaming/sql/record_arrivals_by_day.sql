-- record_arrivals_by_day
WITH v AS (SELECT DISTINCT id, record_ts FROM loan_records),
f AS (SELECT id, min(record_ts) AS first_ts FROM v GROUP BY id),
a AS (SELECT CAST(record_ts AS DATE) AS day, COUNT(*) AS versions FROM v GROUP BY 1),
n AS (SELECT CAST(first_ts AS DATE) AS day, COUNT(*) AS new_loans FROM f GROUP BY 1)
SELECT a.day, a.versions, COALESCE(n.new_loans, 0) AS new_loans, a.versions - COALESCE(n.new_loans, 0) AS updates
FROM a LEFT JOIN n ON a.day = n.day ORDER BY 1
