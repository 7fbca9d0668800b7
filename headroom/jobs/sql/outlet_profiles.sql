SELECT outlet_id, coalesce(outlet_size, 'Unknown') AS outlet_size, coalesce(outlet_type, 'Unknown') AS outlet_type,
       coalesce(cooler_count, 0) AS cooler_count, coalesce(dynamic_tier, 'Tier-4') AS dynamic_tier,
       coalesce(avg_monthly_volume, panel_mean) AS avg_monthly_volume, row_id IS NULL AS is_recovered
FROM (SELECT outlet_id, avg(total_volume) AS panel_mean FROM outlet_month_panel GROUP BY outlet_id)
LEFT JOIN (SELECT * FROM silver_outlet_master WHERE rejection_reason = '') USING (outlet_id)
