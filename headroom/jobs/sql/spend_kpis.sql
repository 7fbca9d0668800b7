SELECT coalesce(province, 'All') AS province, coalesce(distributor_id, 'All') AS distributor_id, count(*) AS outlets,
       count(*) FILTER (trade_spend > 0) AS funded_outlets, coalesce(sum(trade_spend), 0)::BIGINT AS total_spend,
       coalesce(sum(volume_lift) FILTER (trade_spend > 0), 0) AS total_lift,
       if(total_spend = 0, 0, total_lift / (total_spend / 1000)) AS lift_per_1000, 250 * total_lift AS monthly_revenue,
       if(monthly_revenue = 0, 0, total_spend / monthly_revenue) AS payback_months
FROM outlet_spend s
GROUP BY ROLLUP (s.province, s.distributor_id)
