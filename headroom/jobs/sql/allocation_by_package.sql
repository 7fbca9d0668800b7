WITH packages(package_cost, package_name) AS (
    VALUES (15000, '15K POSM & Discounts'), (40000, '40K Visibility & Refurbish'), (90000, '90K Core Asset Injection')
)
SELECT package_cost, package_name, count(*) FILTER (is_candidate) AS candidates,
       count(*) FILTER (trade_spend > 0) AS funded_outlets, coalesce(sum(trade_spend), 0)::BIGINT AS total_spend,
       sum(if(trade_spend > 0, c.volume_lift, 0)) AS total_lift,
       total_lift / nullif(total_spend / 1000, 0) AS lift_per_1000,
       (sum(total_spend) OVER () - sum(total_spend) OVER (ORDER BY package_cost))::BIGINT AS spend_remaining
FROM packages
LEFT JOIN spend_candidates c ON investment_cost = package_cost
LEFT JOIN greedy_spend_plan USING (outlet_id)
GROUP BY package_cost, package_name
