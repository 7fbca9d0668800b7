WITH percentiles AS (
    SELECT DISTINCT outlet_id, driver_group, 100 * cume_dist() OVER (PARTITION BY driver_group ORDER BY gravity) AS pct
    FROM outlet_month_panel JOIN outlet_group_gravities USING (outlet_id)
)
SELECT outlet_id, avg(pct) AS mean_percentile, stddev_pop(pct) AS percentile_spread
FROM percentiles
GROUP BY outlet_id
HAVING mean_percentile > 50
ORDER BY round(percentile_spread, 9) DESC, outlet_id
LIMIT 1
