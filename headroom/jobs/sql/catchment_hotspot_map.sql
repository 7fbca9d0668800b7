SELECT outlet_id, latitude, longitude, poi_driver_catchment, count(*) AS panel_rows
FROM outlet_month_panel JOIN outlet_points USING (outlet_id) JOIN gold_spatial_features USING (outlet_id)
WHERE latitude > 6.5 AND latitude < 7.3 AND longitude > 79.8 AND longitude < 80.2
GROUP BY ALL
