WITH reasons AS (
    SELECT table_name || '_quarantine' AS table_name, dq_reason, count(*) AS row_count,
           min(recorded_at)::DATE AS first_seen, max(recorded_at)::DATE AS last_seen
    FROM judged_rows WHERE dq_reason IS NOT NULL GROUP BY 1, 2
)
SELECT *, row_count / (SELECT sum(row_count) FROM reasons o WHERE o.table_name = r.table_name) AS table_share
FROM reasons r
