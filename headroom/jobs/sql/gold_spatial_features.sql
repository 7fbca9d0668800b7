WITH sums AS (
    SELECT outlet_id,
           round(sum(if(poi_group = 'youth', gravity, 0)), 4) AS gravity_group_youth,
           round(sum(if(poi_group = 'health', gravity, 0)), 4) AS gravity_group_health,
           round(sum(if(poi_group = 'leisure', gravity, 0)), 4) AS gravity_group_leisure,
           round(sum(if(poi_group = 'transit', gravity, 0)), 4) AS gravity_group_transit,
           round(sum(if(poi_group = 'athletic', gravity, 0)), 4) AS gravity_group_athletic,
           round(sum(if(poi_group = 'religious', gravity, 0)), 4) AS gravity_group_religious,
           round(sum(if(poi_group = 'tourist', gravity, 0)), 4) AS gravity_group_tourist,
           round(sum(if(poi_group = 'nightlife', gravity, 0)), 4) AS gravity_group_nightlife,
           round(sum(if(poi_role = 'driver', gravity, 0)), 4) AS total_driver_gravity,
           coalesce(sum(poi_count), 0)::BIGINT AS poi_total_catchment,
           sum(if(poi_role = 'driver', poi_count, 0))::BIGINT AS poi_driver_catchment,
           sum(if(poi_role = 'competitor', poi_count, 0))::BIGINT AS poi_cannibal_risk
    FROM outlet_points LEFT JOIN outlet_poi_gravity USING (outlet_id) LEFT JOIN poi_taxonomy USING (poi_category)
    GROUP BY outlet_id
)
SELECT outlet_id, COLUMNS('gravity_group_'), COLUMNS('saturation'), competitor_count_flat, total_driver_gravity,
       poi_total_catchment, poi_driver_catchment, poi_cannibal_risk,
       round(total_driver_gravity / (competitive_saturation_index + 0.1), 4) AS latent_opportunity_ratio,
       if(total_driver_gravity > median(nullif(total_driver_gravity, 0)) OVER () AND competitor_count_flat = 0, 1, 0)
           AS is_isolated_goldmine
FROM sums JOIN outlet_competition USING (outlet_id)
