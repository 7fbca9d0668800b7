SELECT row_id, outlet_id, count(*) OVER same_key AS key_rows, row_id > min(row_id) OVER same_key AS rejected_keep_first,
       row_id < max(row_id) OVER same_key AS rejected_keep_last, key_rows > 1 AS rejected_keep_none
FROM outlet_coordinates
WINDOW same_key AS (PARTITION BY outlet_id)
