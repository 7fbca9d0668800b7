WITH drivers AS (
    SELECT outlet_id,
           list(upper(driver_group[1]) || driver_group[2:] || ' Traffic' ORDER BY gravity DESC, display_order)[1:3]
               AS top_drivers,
           max(gravity, 3) AS top_driver_scores
    FROM outlet_group_gravities
    GROUP BY outlet_id
)
SELECT outlet_id, dynamic_tier, avg_monthly_volume, maximum_monthly_liters, volume_lift,
       100 * volume_lift / greatest(0.1, avg_monthly_volume) AS growth_pct, trade_spend, trade_spend > 0 AS is_funded,
       volume_lift / nullif(trade_spend / 1000, 0) AS lift_per_1000, top_drivers, top_driver_scores
FROM outlet_spend JOIN drivers USING (outlet_id)
