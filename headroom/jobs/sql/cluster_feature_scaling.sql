WITH numbers AS (
    UNPIVOT (SELECT coalesce(COLUMNS([
        'poi_total_catchment', 'poi_driver_catchment', 'poi_cannibal_risk', 'tuition_weekend_surge',
        'tourist_peak_multiplier', 'sports_big_match_spike', 'health_catchment_spike', 'number_of_weekends',
        'holiday_count', 'has_high_footfall_catchment', 'has_cannibalization_risk']), 0)::DOUBLE FROM gold_model_input)
    ON COLUMNS(*) INTO NAME feature_name VALUE v
), labelled AS (
    UNPIVOT (SELECT outlet_type, dynamic_tier FROM gold_model_input) ON COLUMNS(*) INTO NAME field VALUE held
), levels AS (
    SELECT field, held AS wanted FROM labelled GROUP BY field, held QUALIFY held > min(held) OVER (PARTITION BY field)
), encoded AS (
    SELECT * FROM numbers
    UNION ALL SELECT field || '_' || wanted, (held = wanted)::DOUBLE FROM labelled JOIN levels USING (field)
)
SELECT feature_name, avg(v) AS mean_value, stddev_pop(v) AS std_value,
       if(std_value = 0, 0, (min(v) - mean_value) / std_value) AS min_scaled,
       if(std_value = 0, 0, (max(v) - mean_value) / std_value) AS max_scaled
FROM encoded
GROUP BY feature_name
