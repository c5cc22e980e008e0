-- dropped_incomplete
SELECT COUNT(*) FILTER (WHERE loan_amnt IS NULL) AS no_amount, COUNT(*) FILTER (WHERE issue_d IS NULL) AS no_issue,
  COUNT(*) FILTER (WHERE grade IS NULL) AS no_grade,
  COUNT(*) FILTER (WHERE loan_amnt IS NULL OR issue_d IS NULL OR grade IS NULL) AS dropped,
  COUNT(*) FILTER (WHERE NOT (loan_amnt IS NULL OR issue_d IS NULL OR grade IS NULL)) AS kept FROM current_loans
