WITH split AS (
    SELECT line_id, file_name, [nullif(trim(part, ' '), '') FOR part IN string_split(raw_line, ',')] AS parts,
           CASE WHEN len(parts) = 5 THEN parts END AS fields
    FROM run_export_lines
    WHERE trim(raw_line, ' ') <> ''
      AND raw_line <> 'production_run_id,work_order_id,actual_quantity,scrap_quantity,run_date'
),
typed AS (
    SELECT *, [CASE WHEN regexp_full_match(field, '[+-]?[0-9]+') THEN field END FOR field IN fields] AS digits,
           try_cast(digits[1] AS BIGINT) AS production_run_id, try_cast(digits[2] AS BIGINT) AS work_order_id,
           try_cast(digits[3] AS INT) AS actual_quantity, try_cast(digits[4] AS INT) AS scrap_quantity,
           CASE WHEN regexp_full_match(fields[5], '(?s)\d{4}-\d\d-\d\d([ T].*)?') AND fields[5] NOT LIKE '0000%'
                THEN try_cast(left(fields[5], 10) AS DATE) END AS run_date
    FROM split
)
SELECT line_id, file_name, production_run_id, work_order_id, actual_quantity, scrap_quantity, run_date,
       CASE WHEN fields IS NULL THEN 'malformed'
            WHEN list_count(fields)
                 > list_count([production_run_id, work_order_id, actual_quantity, scrap_quantity, year(run_date)])
            THEN 'bad_value'
            ELSE 'ok' END AS status
FROM typed
