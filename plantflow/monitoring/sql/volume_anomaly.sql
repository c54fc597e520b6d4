WITH counts AS (
    SELECT replace(table_name, 'silver_', '') AS table_name, recorded_at::DATE AS batch_date, count(*) AS rows
    FROM judged_rows GROUP BY ALL
),
calendar AS (
    SELECT table_name, unnest(generate_series(min(batch_date), max(batch_date), INTERVAL 1 DAY))::DATE AS batch_date
    FROM counts GROUP BY table_name
),
days AS (
    SELECT table_name, batch_date, coalesce(rows, 0) AS row_count,
           CASE WHEN count(*) OVER recent >= 2 THEN list(coalesce(rows, 0)) OVER recent END AS baseline
    FROM calendar LEFT JOIN counts USING (table_name, batch_date)
    WINDOW recent AS (PARTITION BY table_name ORDER BY batch_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT table_name, batch_date, row_count, list_avg(baseline) AS baseline_mean,
       CASE WHEN list_min(baseline) < list_max(baseline)
            THEN (row_count - baseline_mean) / list_stddev_samp(baseline) END AS z_score,
       CASE WHEN z_score IS NULL THEN row_count <> baseline[1] ELSE round(abs(z_score), 9) > 3 END AS is_anomaly
FROM days
