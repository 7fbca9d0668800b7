SELECT outlet_id, distributor_id, yr, mon, total_volume, total_bill, returns_count, lazy_rep_flag, volume_cv,
       outlet_size, outlet_type, dynamic_tier, cooler_count, avg_monthly_volume,
       coalesce(COLUMNS('^(gravity_group_.*|competitive_saturation_index|comp_saturation_(retail|food))$'), 0) AS '\1',
       comp_saturation_hospitality, comp_saturation_liquor,
       coalesce(COLUMNS('^(competitor_count_flat|total_driver_gravity)$'), 0) AS '\1',
       poi_total_catchment, poi_driver_catchment, poi_cannibal_risk,
       coalesce(COLUMNS('^(latent_opportunity_ratio|is_isolated_goldmine|has_.*)$'), 0) AS '\1',
       seasonality_index, holiday_count, number_of_weekends, is_cultural_month, is_high_season,
       i.* EXCLUDE (outlet_id, distributor_id, yr, mon),
       if(volume_cv < 0.25 AND total_volume > 0 AND (total_interaction_score > 0 OR g.total_driver_gravity > 0.5), 1, 0)
           AS is_censored
FROM outlet_month_panel
JOIN demand_interactions i USING (outlet_id, distributor_id, yr, mon)
JOIN outlet_profiles USING (outlet_id)
JOIN distributor_month_calendar USING (distributor_id, yr, mon)
LEFT JOIN gold_spatial_features g USING (outlet_id)
LEFT JOIN outlet_catchment_flags USING (outlet_id)
