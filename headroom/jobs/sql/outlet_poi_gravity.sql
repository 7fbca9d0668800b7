SELECT outlet_id, poi_category, round(list_sum([exp(-0.003 * near) FOR near IN min(d, 50)]), 4) AS gravity,
       count(*) FILTER (d <= 1000) AS poi_count
FROM outlet_place_distances
GROUP BY outlet_id, poi_category
