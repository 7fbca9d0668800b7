WITH rivals AS (
    SELECT outlet_id, poi_group, d, if(d < 500, 1 / (d + 1) ** 2, 0) AS pull,
           if(row_number() OVER (PARTITION BY outlet_id ORDER BY d) <= 30, pull, 0) AS overall,
           if(row_number() OVER (PARTITION BY outlet_id, poi_group ORDER BY d) <= 30, pull, 0) AS in_group
    FROM outlet_place_distances
    WHERE poi_role = 'competitor'
)
SELECT outlet_id, round(coalesce(sum(overall), 0), 4) AS competitive_saturation_index,
       round(sum(if(poi_group = 'retail', in_group, 0)), 4) AS comp_saturation_retail,
       round(sum(if(poi_group = 'food', in_group, 0)), 4) AS comp_saturation_food,
       round(sum(if(poi_group = 'hospitality', in_group, 0)), 4) AS comp_saturation_hospitality,
       round(sum(if(poi_group = 'liquor', in_group, 0)), 4) AS comp_saturation_liquor,
       count(*) FILTER (d <= 1000) AS competitor_count_flat
FROM outlet_points LEFT JOIN rivals USING (outlet_id)
GROUP BY outlet_id
