WITH factors AS (
    SELECT outlet_id, distributor_id, yr, mon, number_of_weekends::DOUBLE AS w, holiday_count::DOUBLE AS h,
           is_cultural_month::DOUBLE AS c, is_high_season::DOUBLE AS s,
           coalesce(COLUMNS('^(has_.*|gravity_group_.*|competitive_saturation_index)$'), 0) AS '\1'
    FROM outlet_month_panel
    JOIN distributor_month_calendar USING (distributor_id, yr, mon)
    LEFT JOIN outlet_catchment_flags USING (outlet_id)
    LEFT JOIN gold_spatial_features USING (outlet_id)
)
SELECT outlet_id, distributor_id, yr, mon,
       has_youth_catchment * w AS tuition_weekend_surge,
       has_leisure_catchment * s AS tourist_peak_multiplier,
       has_athletic_catchment * (1.5 * c + w) AS sports_big_match_spike,
       has_health_catchment * (w + h) AS health_catchment_spike,
       gravity_group_youth * w AS tuition_weekend_gravity,
       gravity_group_leisure * s AS tourist_peak_gravity,
       gravity_group_athletic * (1.5 * c + w) AS sports_match_gravity,
       gravity_group_health * (w + h) AS health_pulse_gravity,
       competitive_saturation_index * (1 - s) AS competition_season_pressure,
       tuition_weekend_surge + tourist_peak_multiplier + sports_big_match_spike + health_catchment_spike
           AS total_interaction_score
FROM factors
