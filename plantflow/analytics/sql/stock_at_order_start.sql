SELECT work_order_id, o.plant_id, o.product_id, planned_start_date, planned_quantity,
       date AS stock_date, qty_on_hand, qty_on_hand >= planned_quantity AS covered
FROM clean_orders o ASOF LEFT JOIN stock_levels s
  ON o.plant_id = s.plant_id AND o.product_id = s.product_id AND planned_start_date >= date
