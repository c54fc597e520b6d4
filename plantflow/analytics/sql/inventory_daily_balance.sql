WITH in_force AS (
    SELECT *, lead(date - 1, 1, (SELECT max(date) FROM stock_levels))
                  OVER (PARTITION BY plant_id, product_id ORDER BY date) AS last_day
    FROM stock_levels
),
product_days AS (
    SELECT plant_id, unnest(generate_series(date, last_day, INTERVAL 1 DAY))::DATE AS day, qty_on_hand AS level
    FROM in_force
)
SELECT plant_id, day AS date, count(*) AS products_tracked, count(*) FILTER (level = 0) AS products_out,
       sum(level)::BIGINT AS qty_on_hand
FROM product_days GROUP BY ALL
