WITH totals AS (
    SELECT count(*) AS months, avg(volume) AS avg_monthly_total, max(volume) AS max_monthly_total,
           (SELECT sum(maximum_monthly_liters) FROM peer_ceiling_potential) AS potential_total
    FROM (SELECT sum(total_volume) AS volume FROM gold_model_input GROUP BY yr, mon)
)
SELECT *, 100 * (potential_total - max_monthly_total) / nullif(max_monthly_total, 0) AS growth_pct FROM totals
