WITH started AS (
    SELECT plant_id, production_run_id, min(run_date) AS day
    FROM production_rows WHERE plant_id IS NOT NULL AND run_date IS NOT NULL GROUP BY ALL
),
waits AS (
    SELECT plant_id, (min(inspection_date - day) FILTER (inspection_date >= day))::INT AS lead_days,
           CASE WHEN lead_days IS NOT NULL THEN 'inspected'
                WHEN count(inspection_id) = 0 THEN 'never_inspected'
                WHEN count(inspection_id) > count(inspection_date) THEN 'undated'
                ELSE 'only_before_run' END AS status
    FROM started LEFT JOIN clean_inspections USING (production_run_id) GROUP BY plant_id, production_run_id
),
counts AS (SELECT plant_id, status, lead_days, count(*) AS runs FROM waits GROUP BY ALL)
SELECT *, (SELECT sum(o.runs * (o.lead_days <= c.lead_days)::INT) / sum(o.runs)
           FROM counts o WHERE o.plant_id = c.plant_id) AS inspected_share
FROM counts c
