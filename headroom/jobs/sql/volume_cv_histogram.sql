WITH bins AS (
    SELECT bin_no, if(bin_no > 0, (bin_no - 1) / 100, NULL) AS lower_edge,
           if(bin_no <= 100, bin_no / 100, NULL) AS upper_edge
    FROM (SELECT unnest(range(102))::INT AS bin_no)
)
SELECT bin_no, lower_edge, upper_edge, count(volume_cv) AS panel_rows
FROM bins LEFT JOIN outlet_month_panel
  ON total_volume > 0 AND volume_cv >= coalesce(lower_edge, '-inf') AND volume_cv < coalesce(upper_edge, 'inf')
GROUP BY ALL
