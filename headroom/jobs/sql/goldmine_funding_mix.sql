SELECT if(is_isolated_goldmine = 1, 'Isolated Goldmines', 'Strategic Urban Hubs') AS target_type,
       count(*) AS funded_outlets, 100 * funded_outlets / sum(funded_outlets) OVER () AS funded_pct
FROM outlet_spend
WHERE trade_spend > 0
GROUP BY target_type
