SELECT outlet_id, count(*) AS periods, avg(volume) AS mean_volume, max(volume) AS max_volume,
       coalesce(stddev_samp(volume) / nullif(mean_volume, 0), 0) AS volume_cv,
       volume_cv < 0.25 AND mean_volume > 0 AS is_flatlined
FROM (SELECT outlet_id, distributor_id, yr, mon, sum(volume_liters) AS volume FROM netted_transactions GROUP BY ALL)
GROUP BY outlet_id
