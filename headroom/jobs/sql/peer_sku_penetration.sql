SELECT peer_group, sku_id, count(DISTINCT outlet_id) AS shops_selling, group_size,
       shops_selling / group_size AS penetration, penetration > 0.5 AS is_core, median(volume) AS median_monthly_volume
FROM peer_monthly_volumes
GROUP BY peer_group, sku_id, group_size
