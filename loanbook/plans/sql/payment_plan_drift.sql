-- payment_plan_drift
WITH plan AS (
  SELECT id, CAST(regexp_extract(term, '([0-9]+)', 1) AS INTEGER) AS n, CAST(installment AS DECIMAL(18, 6)) AS rate,
    CAST(strptime('01-' || issue_d, '%d-%b-%Y') AS DATE) AS issued
  FROM current_loans WHERE loan_amnt IS NOT NULL AND issue_d IS NOT NULL AND grade IS NOT NULL AND term IS NOT NULL AND installment > 0
),
bills AS (SELECT DISTINCT id, payment_no, due_on, paid_on, amount FROM loan_payments WHERE due_on IS NOT NULL),
ends AS (SELECT id, date_trunc('month', max(greatest(due_on, paid_on))) AS last FROM bills GROUP BY id),
months AS (
  SELECT plan.*, CAST(unnest(generate_series(CAST(issued + INTERVAL 1 MONTH AS TIMESTAMP), CAST(last AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS month_start
  FROM plan JOIN ends USING (id)
),
sums AS (
  SELECT m.id, m.month_start, any_value(m.rate) AS rate, any_value(rate * least(n, date_diff('month', issued, m.month_start))) AS due,
    coalesce(sum(CAST(b.amount AS DECIMAL(18, 6))), 0) AS paid
  FROM months m LEFT JOIN bills b ON b.id = m.id AND b.paid_on < m.month_start + INTERVAL 1 MONTH
  GROUP BY m.id, m.month_start
)
SELECT id, month_start, CAST(round(due, 2) AS DOUBLE) AS due_to_date, CAST(round(paid, 2) AS DOUBLE) AS paid_to_date,
  CAST(round(due - paid, 2) AS DOUBLE) AS behind, CAST(due - paid AS DOUBLE) / CAST(rate AS DOUBLE) AS installments_behind
FROM sums
