WITH months AS (
    SELECT DISTINCT outlet_id, yr * 12::BIGINT + mon AS month_no FROM netted_transactions WHERE mon BETWEEN 1 AND 12
), gaps AS (
    SELECT outlet_id, count(*) AS active_months, max(month_no) - min(month_no) + 1 - count(*) AS gap_months,
           max((SELECT min(n.month_no) FROM months n WHERE n.outlet_id = m.outlet_id AND n.month_no > m.month_no)
               - month_no - 1) AS longest_gap
    FROM months m GROUP BY outlet_id
), outlets AS (
    SELECT m.*, peer_group FROM outlet_serving_mart m LEFT JOIN outlet_peer_groups USING (outlet_id)
), usual AS (
    SELECT peer_group, median(cooler_count::DOUBLE) AS coolers, median(avg_monthly_volume) AS volume
    FROM outlets GROUP BY peer_group
)
SELECT outlet_id, coalesce(active_months, 0) AS active_months, coalesce(gap_months, 0) AS gap_months,
       coalesce(longest_gap, 0) AS longest_gap,
       coalesce((SELECT sum(months) FROM outlet_volume_plateaus p WHERE p.outlet_id = o.outlet_id), 0)::BIGINT
           AS plateau_months,
       (SELECT max(volume_cv) < 0.25 FROM outlet_month_panel p WHERE p.outlet_id = o.outlet_id) AS is_flat,
       coalesce(cooler_count < coolers, false) AS has_few_coolers,
       coalesce(avg_monthly_volume < volume
                AND total_driver_gravity > (SELECT median_positive_gravity FROM spatial_feature_summary), false)
           AS is_under_potential
FROM outlets o LEFT JOIN gaps USING (outlet_id) LEFT JOIN usual USING (peer_group)
