WITH calendar AS (
    SELECT unnest(generate_series(min(planned_start_date), max(planned_start_date), INTERVAL 1 DAY))::DATE AS date
    FROM clean_orders
)
SELECT plant_id, date, count(*) AS open_orders, sum(planned_quantity)::BIGINT AS open_planned_qty
FROM clean_orders JOIN calendar ON date BETWEEN planned_start_date AND planned_end_date GROUP BY ALL
