SELECT outlet_id, poi_driver_catchment, poi_cannibal_risk, poi_total_catchment
FROM gold_spatial_features
WHERE poi_total_catchment > 0
