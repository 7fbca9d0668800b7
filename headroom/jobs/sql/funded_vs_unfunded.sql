SELECT if(trade_spend > 0, 'Funded', 'Unfunded') AS status, count(*) AS outlets, avg(volume_lift) AS mean_lift,
       min(maximum_monthly_liters) AS min_potential, quantile_cont(maximum_monthly_liters, 0.25) AS q25_potential,
       median(maximum_monthly_liters) AS median_potential, quantile_cont(maximum_monthly_liters, 0.75) AS q75_potential,
       max(maximum_monthly_liters) AS max_potential
FROM outlet_spend
WHERE in_plan
GROUP BY ALL
