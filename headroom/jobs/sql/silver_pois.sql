WITH finite AS (
    SELECT * REPLACE (if(isfinite(longitude), longitude, NULL) AS longitude,
                      if(isfinite(latitude), latitude, NULL) AS latitude)
    FROM poi_raw
)
SELECT *, concat(
    if(regexp_full_match(coalesce(osm_id, ''), '\s*'), 'NULL:osm_id; ', ''),
    if(regexp_full_match(coalesce(poi_category, ''), '\s*'), 'NULL:poi_category; ', ''),
    if(longitude IS NULL, 'NULL:longitude; ', ''),
    if(latitude IS NULL, 'NULL:latitude; ', ''),
    if(row_id > min(row_id) OVER (PARTITION BY osm_id), 'DUPLICATE:osm_id; ', '')
) AS rejection_reason
FROM finite
