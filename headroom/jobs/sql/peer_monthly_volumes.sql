-- What each outlet with a peer group sold of each product in each month.
SELECT peer_group, group_size, outlet_id, yr, mon, sku_id, sum(volume_liters) AS volume
FROM silver_transactions JOIN outlet_peer_groups USING (outlet_id)
GROUP BY ALL
