-- current_loans
SELECT * FROM current_loans ORDER BY id
