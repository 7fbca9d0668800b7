SELECT outlet_id, distributor_id, cooler_count, volume_lift,
       CASE WHEN cooler_count = 0 AND volume_lift > 500 THEN 90000
            WHEN cooler_count = 0 OR cooler_count >= 3 THEN 15000 ELSE 40000 END AS investment_cost,
       coalesce(volume_lift > 10 AND poi_total_catchment > 0, false) AS is_candidate
FROM outlet_serving_mart
WHERE distributor_id IN ('DIST_W_01', 'DIST_W_02', 'DIST_W_03')
