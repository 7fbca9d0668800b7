WITH delivered AS (
    SELECT fields[1] AS outlet_id, fields[2]::DOUBLE AS latitude, fields[3]::DOUBLE AS longitude
    FROM export_records
    WHERE dataset = 'outlet_coordinates' AND status = 'loaded' AND list_count(fields) = 3
    QUALIFY row_number() OVER (PARTITION BY fields[1] ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT * FROM outlet_coordinates ANTI JOIN delivered USING (outlet_id)
UNION ALL BY NAME
SELECT (SELECT coalesce(max(row_id), 0) FROM outlet_coordinates) + row_number() OVER () AS row_id, * FROM delivered
