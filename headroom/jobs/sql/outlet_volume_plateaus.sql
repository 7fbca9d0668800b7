WITH months AS (
    SELECT outlet_id, yr, mon, yr * 12::BIGINT + mon AS month_no, round(sum(volume_liters), 6) AS volume
    FROM netted_transactions WHERE mon BETWEEN 1 AND 12 GROUP BY outlet_id, yr, mon
), marked AS (
    SELECT *, max(volume) OVER (PARTITION BY outlet_id) AS peak,
           lag((month_no + 1, volume)) OVER in_time IS DISTINCT FROM (month_no, volume) AS is_new
    FROM months WINDOW in_time AS (PARTITION BY outlet_id ORDER BY month_no)
), runs AS (
    SELECT *, sum(is_new::INT) OVER (PARTITION BY outlet_id ORDER BY month_no) AS run FROM marked
)
SELECT outlet_id, arg_min(yr, month_no) AS start_yr, arg_min(mon, month_no) AS start_mon,
       arg_max(yr, month_no) AS end_yr, arg_max(mon, month_no) AS end_mon, count(*)::INT AS months,
       volume AS plateau_volume, volume = peak AS is_at_peak
FROM runs WHERE volume > 0
GROUP BY outlet_id, run, volume, peak
HAVING count(*) >= 3
