SELECT outlet_id, max(if(poi_role = 'driver', 1, 0)) AS has_high_footfall_catchment,
       max(if(poi_role = 'competitor', 1, 0)) AS has_cannibalization_risk,
       max(if(poi_group = 'youth', 1, 0)) AS has_youth_catchment,
       max(if(poi_group = 'leisure', 1, 0)) AS has_leisure_catchment,
       max(if(poi_group = 'health', 1, 0)) AS has_health_catchment,
       max(if(poi_group = 'athletic', 1, 0)) AS has_athletic_catchment,
       max(if(poi_group = 'religious', 1, 0)) AS has_religious_catchment,
       max(if(poi_group = 'tourist', 1, 0)) AS has_tourist_catchment
FROM outlet_points LEFT JOIN (SELECT * FROM outlet_place_distances WHERE d <= 1000) USING (outlet_id)
GROUP BY outlet_id
