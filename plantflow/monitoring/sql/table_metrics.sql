WITH profiles AS (
    SELECT 'plants' AS table_name, count(*) AS row_count,
           [count(COLUMNS(*))::TEXT, min(COLUMNS(*))::TEXT, max(COLUMNS(*))::TEXT] FROM plants
    UNION ALL BY NAME
    SELECT 'products' AS table_name, count(*) AS row_count,
           [count(COLUMNS(*))::TEXT, min(COLUMNS(*))::TEXT, max(COLUMNS(*))::TEXT] FROM products
    UNION ALL BY NAME
    SELECT 'suppliers' AS table_name, count(*) AS row_count,
           [count(COLUMNS(*))::TEXT, min(COLUMNS(*))::TEXT, max(COLUMNS(*))::TEXT] FROM suppliers
    UNION ALL BY NAME
    SELECT 'workorders' AS table_name, count(*) AS row_count,
           [count(COLUMNS(*))::TEXT, min(COLUMNS(*))::TEXT, max(COLUMNS(*))::TEXT] FROM workorders
    UNION ALL BY NAME
    SELECT 'productionruns' AS table_name, count(*) AS row_count,
           [count(COLUMNS(*))::TEXT, min(COLUMNS(*))::TEXT, max(COLUMNS(*))::TEXT] FROM productionruns
    UNION ALL BY NAME
    SELECT 'qualityinspections' AS table_name, count(*) AS row_count,
           [count(COLUMNS(*))::TEXT, min(COLUMNS(*))::TEXT, max(COLUMNS(*))::TEXT] FROM qualityinspections
    UNION ALL BY NAME
    SELECT 'inventory' AS table_name, count(*) AS row_count,
           [count(COLUMNS(*))::TEXT, min(COLUMNS(*))::TEXT, max(COLUMNS(*))::TEXT] FROM inventory
),
columns AS (
    SELECT *, CASE WHEN column_name IN ('recorded_at', 'last_updated') THEN 19 ELSE 2147483647 END AS width
    FROM profiles UNPIVOT (profile FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
)
SELECT table_name, column_name, row_count, row_count - profile[1]::BIGINT AS null_count,
       left(profile[2], width) AS min_value, left(profile[3], width) AS max_value
FROM columns
