-- rejection_summary_by_month
WITH r AS (SELECT *, regexp_replace(trim(dti_ratio), '%$', '') AS dti_text FROM loan_rejections),
t AS (SELECT *, CASE WHEN regexp_full_match(dti_text, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(dti_text AS DOUBLE) END AS dti FROM r)
SELECT CAST(date_trunc('month', application_date) AS DATE) AS month_start, COUNT(*) AS applications,
  (CAST(CAST(SUM(CAST(amount_requested AS DECIMAL(38,6))) AS DOUBLE) AS DOUBLE) / NULLIF(CAST(COUNT(amount_requested) AS DOUBLE), 0)) AS avg_amount,
  (CAST(COUNT(*) FILTER (WHERE risk_score IS NULL) AS DOUBLE) / NULLIF(CAST(COUNT(*) AS DOUBLE), 0)) AS null_score_share,
  (CAST(CAST(SUM(CAST(dti AS DECIMAL(38,6))) AS DOUBLE) AS DOUBLE) / NULLIF(CAST(COUNT(dti) AS DOUBLE), 0)) AS avg_dti,
  (CAST(COUNT(*) FILTER (WHERE policy_code = 2) AS DOUBLE) / NULLIF(CAST(COUNT(*) AS DOUBLE), 0)) AS policy_2_share
FROM t GROUP BY 1 ORDER BY 1
