-- Every outlet with every relevant place closer than 1500 metres.
WITH places AS (
    SELECT poi_category, poi_role, poi_group, 6371008.8e0 * cos(radians(6.9e0)) * radians(longitude) AS x,
           6371008.8e0 * radians(latitude) AS y
    FROM silver_pois JOIN poi_taxonomy USING (poi_category)
    WHERE rejection_reason = ''
)
SELECT outlet_id, poi_category, poi_role, poi_group, sqrt((o.x - p.x) ** 2 + (o.y - p.y) ** 2) AS d
FROM outlet_points o JOIN places p ON p.y BETWEEN o.y - 1501 AND o.y + 1501
WHERE d < 1500
