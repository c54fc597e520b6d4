SELECT *, lag(issue_rate) OVER (PARTITION BY table_name, rule_name ORDER BY batch_date) AS previous_rate
FROM daily_violations
