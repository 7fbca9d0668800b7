SELECT threshold_pct, (SELECT count(*) FROM outlet_month_panel WHERE total_volume > 0) AS positive_rows,
       count(outlet_id) AS flatlined_rows, count(DISTINCT outlet_id) AS flatlined_outlets
FROM (VALUES (15), (25), (35)) thresholds(threshold_pct)
LEFT JOIN outlet_month_panel ON total_volume > 0 AND volume_cv < threshold_pct / 100
GROUP BY threshold_pct
