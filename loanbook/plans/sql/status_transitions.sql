-- status_transitions
WITH v AS (SELECT DISTINCT ON (id, record_ts) id, record_ts, loan_status FROM loan_records),
p AS (SELECT id, lag(loan_status) OVER (PARTITION BY id ORDER BY record_ts) AS from_status, loan_status AS to_status,
             lag(record_ts) OVER (PARTITION BY id ORDER BY record_ts) AS from_ts, record_ts AS to_ts FROM v)
SELECT * FROM p WHERE from_ts IS NOT NULL AND from_status IS DISTINCT FROM to_status ORDER BY id, to_ts
