-- Unit sales per delivery date and store in two periods, from the rows as they were delivered.
-- Parameters: first and last day key of the current period, then of the prior period.
SELECT file_date AS process_date,
       store_num,
       count(*) AS row_count,
       coalesce(sum(unit_qty) FILTER (WHERE is_current), 0) AS current_units,
       coalesce(sum(unit_qty) FILTER (WHERE is_prior), 0) AS prior_units
FROM (
    SELECT file_date,
           store_num,
           unit_qty,
           tm_dim_key BETWEEN ? AND ? AS is_current,
           tm_dim_key BETWEEN ? AND ? AS is_prior
    FROM {inventory_facts}
)
WHERE is_current OR is_prior
GROUP BY file_date, store_num
