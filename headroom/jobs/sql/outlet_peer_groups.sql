WITH firsts AS (
    SELECT outlet_id, first(distributor_id ORDER BY yr, mon, distributor_id) AS distributor_id
    FROM silver_transactions
    GROUP BY outlet_id
)
SELECT outlet_id, coalesce(distributor_id, 'nan') AS first_distributor_id, outlet_type, dynamic_tier,
       concat_ws('_', first_distributor_id, outlet_type, dynamic_tier) AS peer_group,
       count(*) OVER (PARTITION BY peer_group) AS group_size
FROM silver_outlet_master LEFT JOIN firsts USING (outlet_id)
WHERE rejection_reason = ''
