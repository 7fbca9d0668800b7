SELECT is_censored, count(*) AS panel_rows, 100 * panel_rows / sum(panel_rows) OVER () AS row_pct,
       count(DISTINCT outlet_id) AS outlets, avg(volume_cv) AS mean_cv,
       avg(poi_driver_catchment) AS mean_driver_catchment, avg(poi_cannibal_risk) AS mean_cannibal_risk
FROM gold_model_input
GROUP BY is_censored
