-- One row of nulls keeps all twelve features in the result when there are no rows.
WITH features AS (
    SELECT total_volume AS y, COLUMNS([
               'poi_total_catchment', 'poi_driver_catchment', 'poi_cannibal_risk', 'tuition_weekend_surge',
               'tourist_peak_multiplier', 'sports_big_match_spike', 'health_catchment_spike',
               'has_high_footfall_catchment', 'has_cannibalization_risk', 'has_youth_catchment',
               'holiday_count'])::DOUBLE,
           dense_rank() OVER (ORDER BY dynamic_tier) - 1e0 AS dynamic_tier_code
    FROM gold_model_input
    UNION ALL BY NAME SELECT NULL AS y
)
SELECT feature_name, count(x) AS rows_used, if(isfinite(corr(y, x)), corr(y, x), NULL) AS correlation,
       if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
       if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept
FROM features UNPIVOT INCLUDE NULLS (x FOR feature_name IN (COLUMNS(* EXCLUDE (y))))
GROUP BY feature_name
