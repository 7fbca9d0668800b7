SELECT uploaded_at::DATE AS upload_date, distributor_id, count(*) AS line_count,
       count(*) FILTER (yr::BIGINT * 12 + mon < year(uploaded_at) * 12 + month(uploaded_at)) AS late_lines,
       count(*) FILTER (isfinite(volume_liters) AND volume_liters < 0) AS return_lines,
       count(*) FILTER (volume_liters = 0) AS zero_lines
FROM transactions_history
GROUP BY ALL
