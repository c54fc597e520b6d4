SELECT table_name, rule_name, batch_date, issue_rate,
       CASE WHEN count(*) OVER recent >= 2 THEN avg(issue_rate) OVER recent END AS baseline_rate,
       round(issue_rate - baseline_rate, 9) > 0.05 AS drifted
FROM daily_violations
WINDOW recent AS (PARTITION BY table_name, rule_name ORDER BY batch_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
