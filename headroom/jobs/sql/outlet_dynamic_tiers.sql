WITH months AS (
    SELECT outlet_id, yr, mon, sum(if(isfinite(volume_liters), volume_liters, 0)) AS volume
    FROM transactions_history
    WHERE outlet_id IS NOT NULL AND yr IS NOT NULL AND mon IS NOT NULL
    GROUP BY ALL
), averages AS (
    SELECT row_id, outlet_id, coalesce(avg(volume), 0) AS avg_monthly_volume
    FROM outlet_master LEFT JOIN months USING (outlet_id)
    GROUP BY ALL
)
SELECT *, CASE WHEN avg_monthly_volume <= quantile_cont(avg_monthly_volume, 0.25) OVER () THEN 'Tier_4_Small'
               WHEN avg_monthly_volume <= quantile_cont(avg_monthly_volume, 0.5) OVER () THEN 'Tier_3_Medium'
               WHEN avg_monthly_volume <= quantile_cont(avg_monthly_volume, 0.75) OVER () THEN 'Tier_2_Large'
               ELSE 'Tier_1_ExtraLarge' END AS dynamic_tier
FROM averages
