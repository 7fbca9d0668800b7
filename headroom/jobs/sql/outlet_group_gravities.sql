-- Eight rows per selling outlet: its gravity for each group of footfall drivers, numbered in display order.
SELECT outlet_id, unnest(range(8)) AS display_order,
       unnest(['youth', 'health', 'leisure', 'transit', 'athletic', 'religious', 'tourist', 'nightlife'])
           AS driver_group,
       coalesce(unnest([gravity_group_youth, gravity_group_health, gravity_group_leisure, gravity_group_transit,
                        gravity_group_athletic, gravity_group_religious, gravity_group_tourist,
                        gravity_group_nightlife]), 0) AS gravity
FROM (SELECT DISTINCT outlet_id FROM netted_transactions) LEFT JOIN gold_spatial_features USING (outlet_id)
