WITH judged AS (
    SELECT * EXCLUDE (rejection_reason), count(*) OVER product AS group_lines,
           avg(volume_liters) OVER product AS mean_volume, stddev_samp(volume_liters) OVER product AS std_volume
    FROM tagged_transactions WHERE rejection_reason = ''
    WINDOW product AS (PARTITION BY outlet_id, sku_id)
    QUALIFY min(volume_liters) OVER product < max(volume_liters) OVER product
)
SELECT *, (volume_liters - mean_volume) / std_volume AS z_score FROM judged WHERE abs(z_score) > 3.5
