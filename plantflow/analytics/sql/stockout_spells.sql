WITH numbered AS (
    SELECT *, count(*) FILTER (qty_on_hand > 0) OVER pair AS spell, lead(date) OVER pair AS next_date
    FROM stock_levels
    WINDOW pair AS (PARTITION BY plant_id, product_id ORDER BY date)
)
SELECT plant_id, product_id, min(date) AS start_date, count(*) AS zero_levels,
       last(next_date ORDER BY date) AS restocked_date, (restocked_date - start_date)::INT AS days_out
FROM numbered WHERE qty_on_hand = 0 GROUP BY plant_id, product_id, spell
