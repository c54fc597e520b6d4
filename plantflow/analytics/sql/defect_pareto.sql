WITH kinds AS (
    SELECT plant_id, coalesce(nullif(kind, ''), 'unknown') AS defect_kind, sum(defect_count)::BIGINT AS total_defects
    FROM quality_rows GROUP BY ALL HAVING total_defects > 0
)
SELECT *, (row_number() OVER ranked)::INT AS defect_rank,
       sum(total_defects) OVER ranked / sum(total_defects) OVER plant AS cumulative_share,
       5 * (sum(total_defects) OVER ranked - total_defects) < 4 * sum(total_defects) OVER plant AS vital
FROM kinds
WINDOW plant AS (PARTITION BY plant_id), ranked AS (PARTITION BY plant_id ORDER BY total_defects DESC, defect_kind)
