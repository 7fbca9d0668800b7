SELECT file_name, line_no, f[1] AS outlet_id, f[2]::INT AS yr, f[3]::INT AS mon, f[4] AS distributor_id, f[5] AS sku_id,
       f[6]::DOUBLE AS volume_liters, f[7]::DOUBLE AS total_bill_value, status = 'malformed' AS is_malformed
FROM (SELECT *, CASE WHEN status = 'loaded' THEN fields END AS f FROM export_records)
WHERE dataset = 'transactions' AND status <> 'skipped'
