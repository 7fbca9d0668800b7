WITH counts AS (
    PIVOT (SELECT outlet_id, poi_category, poi_count FROM outlet_poi_gravity)
    ON poi_category IN (
        accommodation, bakery, bar, beach, buddhist_temple, bus_station, cafe, catholic_church, church_cathedral,
        college_university, convenience_store, cricket_ground, education, educational_services, gas_station,
        grocery_store, gym, hindu_temple, hospital, hotel, landmark_and_historical_building, liquor_store, mosque,
        national_park, park, playground, preschool, resort, restaurant, school, sports_and_recreation_venue,
        sports_club_and_league, stadium_arena, supermarket, train_station, transportation)
    USING max(poi_count)
), located AS (
    SELECT outlet_id, coalesce(COLUMNS(counts.* EXCLUDE (outlet_id)), 0) AS 'poi_count_\0'
    FROM outlet_points LEFT JOIN counts USING (outlet_id)
)
SELECT outlet_id, distributor_id, m.yr, m.mon, outlet_type, located.* EXCLUDE (outlet_id),
       poi_total_catchment, poi_driver_catchment, poi_cannibal_risk, has_high_footfall_catchment,
       has_cannibalization_risk, has_youth_catchment, has_leisure_catchment, has_health_catchment,
       has_athletic_catchment, m.* EXCLUDE (distributor_id, yr, mon),
       has_youth_catchment * m.number_of_weekends::DOUBLE AS tuition_weekend_surge,
       has_leisure_catchment * m.is_high_season::DOUBLE AS tourist_peak_multiplier,
       has_athletic_catchment * (1.5e0 * m.is_cultural_month + m.number_of_weekends) AS sports_big_match_spike,
       has_health_catchment * (m.number_of_weekends + m.holiday_count)::DOUBLE AS health_catchment_spike
FROM outlet_last_rows
JOIN (SELECT * FROM month_features WHERE yr = 2026 AND mon = 1) m USING (distributor_id)
LEFT JOIN located USING (outlet_id)
