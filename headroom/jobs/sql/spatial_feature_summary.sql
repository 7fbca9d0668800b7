SELECT count(*) AS outlets, count(*) FILTER (total_driver_gravity > 0) AS outlets_with_signal,
       count(*) FILTER (is_isolated_goldmine = 1) AS goldmines,
       median(total_driver_gravity) FILTER (total_driver_gravity > 0) AS median_positive_gravity,
       max(p75) AS saturation_p75, count(*) FILTER (s > p75) AS highly_saturated, count(*) FILTER (s > 0) AS contested,
       count(*) FILTER (s > 0.05) AS crowded, min(s) FILTER (s > 0) AS min_positive_saturation, max(s) AS max_saturation
FROM (SELECT *, competitive_saturation_index AS s, quantile_cont(s, 0.75) OVER () AS p75 FROM gold_spatial_features)
