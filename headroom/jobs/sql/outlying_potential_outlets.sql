WITH sides AS (
    SELECT outlet_id, status, maximum_monthly_liters, q25_potential AS q25, q75_potential AS q75,
           CASE WHEN maximum_monthly_liters < q25 - 1.5 * (q75 - q25) - 1e-6 THEN 'low'
                WHEN maximum_monthly_liters > q75 + 1.5 * (q75 - q25) + 1e-6 THEN 'high' ELSE 'none' END AS outlier_side
    FROM outlet_spend JOIN funded_vs_unfunded ON status = if(trade_spend > 0, 'Funded', 'Unfunded')
    WHERE in_plan
)
SELECT outlet_id, status, maximum_monthly_liters,
       least(q25, min(maximum_monthly_liters) FILTER (outlier_side = 'none') OVER box) AS lower_whisker,
       greatest(q75, max(maximum_monthly_liters) FILTER (outlier_side = 'none') OVER box) AS upper_whisker, outlier_side
FROM sides
WINDOW box AS (PARTITION BY status)
