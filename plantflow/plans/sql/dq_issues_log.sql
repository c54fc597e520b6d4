SELECT table_name, rule_name, count(*) FILTER (broken) AS issue_count FROM rule_checks GROUP BY ALL
