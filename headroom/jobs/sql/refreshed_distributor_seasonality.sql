SELECT row_id, distributor_id, yr, mon, seasonality_index FROM distributor_seasonality
UNION ALL
SELECT (SELECT coalesce(max(row_id), 0) FROM distributor_seasonality) + row_number() OVER (ORDER BY file_name, line_no),
       fields[1], fields[2]::INT, fields[3]::INT, fields[4]
FROM export_records WHERE dataset = 'distributor_seasonality' AND status = 'loaded'
