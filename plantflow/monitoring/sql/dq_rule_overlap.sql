SELECT table_name,
       concat_ws(',', CASE WHEN first_broken THEN first_rule END, CASE WHEN second_broken THEN second_rule END,
                      CASE WHEN third_broken THEN third_rule END) AS broken_rules,
       count(*) AS row_count
FROM judged_rows JOIN rule_names USING (table_name)
WHERE dq_reason IS NOT NULL GROUP BY ALL
