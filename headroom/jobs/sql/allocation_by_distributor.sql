SELECT distributor_id, count(*) AS funded_outlets, sum(trade_spend)::BIGINT AS total_spend,
       sum(volume_lift) AS total_lift, sum(is_isolated_goldmine)::BIGINT AS goldmines,
       total_spend / sum(total_spend) OVER () AS spend_share
FROM outlet_spend
WHERE trade_spend > 0
GROUP BY distributor_id
