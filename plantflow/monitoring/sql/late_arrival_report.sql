WITH delays (table_name, delay_days) AS (
    SELECT 'productionruns', recorded_at::DATE - run_date FROM productionruns
    UNION ALL SELECT 'qualityinspections', recorded_at::DATE - inspection_date FROM qualityinspections
    UNION ALL SELECT 'inventory', recorded_at::DATE - last_updated::DATE FROM inventory
),
counts AS (SELECT table_name, delay_days::INT AS delay_days, count(*) AS row_count FROM delays GROUP BY ALL)
SELECT *, (SELECT sum(o.row_count * (o.delay_days <= c.delay_days)::INT) / sum(o.row_count)
           FROM counts o WHERE o.table_name = c.table_name AND o.delay_days IS NOT NULL) AS arrived_share
FROM counts c
