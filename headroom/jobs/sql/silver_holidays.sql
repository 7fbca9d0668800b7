WITH dated AS (
    SELECT row_id, try_cast(regexp_extract(holiday_date, '^\d{4}-\d{2}-\d{2}') AS DATE) AS dt,
           holiday_name, holiday_type
    FROM holiday_list
)
SELECT *, concat(
    if(dt IS NULL, 'NULL:dt; ', ''),
    if(regexp_full_match(coalesce(holiday_name, ''), '\s*'), 'NULL:holiday_name; ', ''),
    if(regexp_full_match(coalesce(holiday_type, ''), '\s*'), 'NULL:holiday_type; ', ''),
    if(row_id > min(row_id) OVER (PARTITION BY dt, holiday_name), 'DUPLICATE:dt+holiday_name; ', '')
) AS rejection_reason
FROM dated
