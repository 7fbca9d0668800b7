WITH finite AS (
    SELECT row_id, outlet_id, if(isfinite(latitude), latitude, NULL) AS latitude,
           if(isfinite(longitude), longitude, NULL) AS longitude
    FROM outlet_coordinates
)
SELECT *, count(*) OVER (PARTITION BY latitude, longitude) > 1 AS is_colocated, concat(
    if(regexp_full_match(coalesce(outlet_id, ''), '\s*'), 'NULL:outlet_id; ', ''),
    if(latitude IS NULL, 'NULL:latitude; ', ''),
    if(longitude IS NULL, 'NULL:longitude; ', ''),
    if(NOT regexp_full_match(outlet_id, 'OUT_\d{5,}'), 'FORMAT:outlet_id!~^OUT_\d{5,}$; ', ''),
    if(row_id > min(row_id) OVER (PARTITION BY outlet_id), 'DUPLICATE:outlet_id; ', ''),
    if(latitude NOT BETWEEN 5.9 AND 9.9, 'RANGE:latitude<5.9or>9.9; ', ''),
    if(longitude NOT BETWEEN 79.5 AND 81.9, 'RANGE:longitude<79.5or>81.9; ', '')
) AS rejection_reason
FROM finite
