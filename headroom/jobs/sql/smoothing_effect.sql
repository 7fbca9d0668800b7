WITH spreads AS (
    SELECT stddev_samp(volume) AS unsmoothed, NULL AS smoothed
    FROM (SELECT outlet_id, sum(volume_liters) AS volume FROM silver_transactions GROUP BY outlet_id, yr, mon)
    GROUP BY outlet_id
    UNION ALL
    SELECT NULL, stddev_samp(total_volume) FROM outlet_month_panel GROUP BY outlet_id
)
SELECT count(unsmoothed) AS raw_outlets, avg(unsmoothed) AS raw_mean_std,
       count(smoothed) AS smoothed_outlets, avg(smoothed) AS smoothed_mean_std
FROM spreads
