SELECT trade_spend AS package_cost,
       (row_number() OVER (PARTITION BY trade_spend ORDER BY outlet_id))::INT AS list_position,
       outlet_id, distributor_id, volume_lift
FROM greedy_spend_plan
WHERE trade_spend > 0
QUALIFY list_position <= 5
