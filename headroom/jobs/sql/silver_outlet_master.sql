WITH stripped AS (
    SELECT * REPLACE (regexp_replace(outlet_size, '^\s+|\s+$', '', 'g') AS outlet_size,
                      regexp_replace(outlet_type, '^\s+|\s+$', '', 'g') AS outlet_type)
    FROM outlet_master
), corrected AS (
    SELECT * REPLACE (
        CASE outlet_size WHEN 'nan' THEN NULL WHEN 'small' THEN 'Small' ELSE outlet_size END AS outlet_size,
        CASE outlet_type WHEN 'Grocry' THEN 'Grocery' WHEN 'Bakry' THEN 'Bakery' ELSE outlet_type END AS outlet_type)
    FROM stripped
)
SELECT row_id, c.outlet_id, outlet_size, cooler_count, outlet_type, avg_monthly_volume, dynamic_tier, concat(
    if(regexp_full_match(coalesce(c.outlet_id, ''), '\s*'), 'NULL:outlet_id; ', ''),
    if(coalesce(outlet_type, '') = '', 'NULL:outlet_type; ', ''),
    if(NOT regexp_full_match(c.outlet_id, 'OUT_\d{5,}'), 'FORMAT:outlet_id!~^OUT_\d{5,}$; ', ''),
    if(outlet_type NOT IN ('Hotel', 'Grocery', 'SMMT', 'Pharmacy', 'Kiosk', 'Bakery', 'Eatery'),
       'INVALID_VALUE:outlet_type; ', ''),
    if(outlet_size NOT IN ('Small', 'Medium', 'Large', 'Extra Large'), 'INVALID_VALUE:outlet_size; ', ''),
    if(coalesce(outlet_size, '') = '', 'NULL:outlet_size; ', ''),
    if(row_id > min(row_id) OVER (PARTITION BY c.outlet_id), 'DUPLICATE:outlet_id; ', '')
) AS rejection_reason
FROM corrected c JOIN outlet_dynamic_tiers USING (row_id)
