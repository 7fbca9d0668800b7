SELECT distributor_id, count(*) AS line_count, count(*) - count(v) AS missing_volumes,
       count(*) FILTER (v < 0) AS negative_volumes, count(*) FILTER (v = 0) AS zero_volumes, min(v) AS min_volume,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75,
       max(v) AS max_volume, avg(v) AS mean_volume, stddev_samp(v) AS std_volume
FROM (SELECT distributor_id, if(isfinite(volume_liters), volume_liters, NULL) AS v FROM transactions_history)
GROUP BY distributor_id
