WITH months AS (
    SELECT outlet_id, distributor_id, yr, mon, sum(volume_liters) AS raw_volume, sum(total_bill_value) AS total_bill,
           count(*) FILTER (is_return) AS returns_count, bool_or(lazy_rep_flag) AS lazy_rep_flag
    FROM gold_portfolio_imputation
    GROUP BY ALL
)
SELECT outlet_id, distributor_id, yr, mon, raw_volume,
       avg(raw_volume) OVER (outlet ORDER BY yr, mon, distributor_id ROWS 2 PRECEDING) AS total_volume,
       total_bill, returns_count, lazy_rep_flag,
       coalesce(stddev_samp(raw_volume) OVER outlet / nullif(avg(raw_volume) OVER outlet, 0), 0) AS volume_cv
FROM months
WINDOW outlet AS (PARTITION BY outlet_id)
