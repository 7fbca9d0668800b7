SELECT *, concat(
    if(regexp_full_match(coalesce(distributor_id, ''), '\s*'), 'NULL:distributor_id; ', ''),
    if(yr IS NULL, 'NULL:yr; ', ''),
    if(mon IS NULL, 'NULL:mon; ', ''),
    if(regexp_full_match(coalesce(seasonality_index, ''), '\s*'), 'NULL:seasonality_index; ', ''),
    if(NOT regexp_full_match(distributor_id, 'DIST_(W|C|NW|S)_\d{2}'),
       'FORMAT:distributor_id!~^DIST_(W|C|NW|S)_\d{2}$; ', ''),
    if(row_id > min(row_id) OVER (PARTITION BY distributor_id, yr, mon), 'DUPLICATE:distributor_id+yr+mon; ', ''),
    if(yr NOT BETWEEN 2023 AND 2026, 'RANGE:yr<2023or>2026; ', ''),
    if(mon NOT BETWEEN 1 AND 12, 'RANGE:mon<1or>12; ', ''),
    if(seasonality_index NOT IN ('Favorable', 'Moderate', 'Un-Favorable'), 'INVALID_VALUE:seasonality_index; ', '')
) AS rejection_reason
FROM distributor_seasonality
