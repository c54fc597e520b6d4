SELECT product_id,
       coalesce(sum(defect_count) FILTER (kind = 'blister'), 0)::BIGINT AS blister,
       coalesce(sum(defect_count) FILTER (kind = 'burr'), 0)::BIGINT AS burr,
       coalesce(sum(defect_count) FILTER (kind = 'chip'), 0)::BIGINT AS chip,
       coalesce(sum(defect_count) FILTER (kind = 'dent'), 0)::BIGINT AS dent,
       coalesce(sum(defect_count) FILTER (kind = 'flash'), 0)::BIGINT AS flash,
       coalesce(sum(defect_count) FILTER (kind = 'porosity'), 0)::BIGINT AS porosity,
       coalesce(sum(defect_count) FILTER (kind = 'rust'), 0)::BIGINT AS rust,
       coalesce(sum(defect_count) FILTER (kind = 'shortfill'), 0)::BIGINT AS shortfill,
       sum(defect_count)::BIGINT - (blister + burr + chip + dent + flash + porosity + rust + shortfill) AS other_types
FROM quality_rows GROUP BY product_id
