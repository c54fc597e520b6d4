WITH days AS (
    SELECT plant_id, run_date, sum(actual_quantity) AS output, sum(scrap_quantity) AS scrap
    FROM production_rows WHERE plant_id IS NOT NULL AND run_date IS NOT NULL GROUP BY ALL
),
calendar AS (
    SELECT plant_id,
           unnest((SELECT generate_series(min(run_date), max(run_date), INTERVAL 1 DAY) FROM days))::DATE AS date
    FROM (SELECT DISTINCT plant_id FROM days)
)
SELECT c.plant_id, date,
       coalesce(sum(output) FILTER (run_date = date), 0)::BIGINT AS actual_qty,
       coalesce(sum(output) FILTER (run_date >= date_trunc('month', date)), 0)::BIGINT AS month_to_date_qty,
       coalesce(sum(output) FILTER (run_date >= date_trunc('year', date)), 0)::BIGINT AS year_to_date_qty,
       coalesce(sum(scrap) FILTER (run_date > date - 7) / nullif(sum(output) FILTER (run_date > date - 7), 0), 0)
           AS scrap_rate_7d
FROM calendar c LEFT JOIN days d ON d.plant_id = c.plant_id AND run_date <= date GROUP BY ALL
