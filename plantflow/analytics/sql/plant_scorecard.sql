WITH made AS (
    SELECT plant_id, date_trunc('month', run_date)::DATE AS month,
           sum(actual_quantity)::BIGINT AS output, sum(scrap_quantity) AS scrap
    FROM production_rows WHERE plant_id IS NOT NULL AND run_date IS NOT NULL GROUP BY ALL
),
found AS (
    SELECT plant_id, date_trunc('month', run_date)::DATE AS month, sum(defect_count) AS defects
    FROM quality_rows GROUP BY ALL
),
cards AS (
    SELECT plant_id, month, output AS total_actual_qty, coalesce(scrap / nullif(output, 0), 0) AS scrap_rate,
           coalesce(defects / nullif(output, 0), 0) AS defect_rate
    FROM made LEFT JOIN found USING (plant_id, month)
)
SELECT *,
       (SELECT 1 + count(*) FROM cards o WHERE o.month = c.month AND o.scrap_rate < c.scrap_rate)::INT AS scrap_rank,
       (SELECT total_actual_qty FROM cards o WHERE o.plant_id = c.plant_id AND o.month + INTERVAL 1 MONTH = c.month)
           AS previous_actual_qty
FROM cards c
