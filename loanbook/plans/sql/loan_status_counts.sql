-- loan_status_counts
SELECT loan_status, COUNT(*) AS n FROM current_loans GROUP BY loan_status ORDER BY n DESC, loan_status ASC NULLS LAST
