SELECT outlet_id, distributor_id,
       CASE split_part(distributor_id, '_', 2) WHEN 'W' THEN 'Western' WHEN 'C' THEN 'Central'
            WHEN 'NW' THEN 'North-Western' WHEN 'S' THEN 'Southern' ELSE 'Other' END AS province,
       l.outlet_type, dynamic_tier, cooler_count, avg_monthly_volume, poi_total_catchment, total_driver_gravity,
       competitive_saturation_index, is_isolated_goldmine,
       if(is_censored = 1, 'Sales-Capped', 'Uncapped') AS censoring_label, latitude, longitude, maximum_monthly_liters,
       greatest(maximum_monthly_liters - avg_monthly_volume, 0) AS volume_lift
FROM outlet_last_rows l JOIN peer_ceiling_potential USING (outlet_id) LEFT JOIN outlet_points USING (outlet_id)
