WITH totals AS (
    SELECT outlet_id, count(DISTINCT sku_id) AS sku_count,
           sum(if(isfinite(volume_liters), volume_liters, 0)) AS total_volume
    FROM transactions_history
    WHERE outlet_id IS NOT NULL
    GROUP BY outlet_id
)
SELECT *, median(total_volume) OVER () AS median_volume,
       sku_count <= 2 AND total_volume > median_volume AS lazy_rep_flag
FROM totals
