SELECT *, false AS is_cf_imputed FROM silver_transactions
UNION ALL
SELECT outlet_id, yr, mon, distributor_id, sku_id, median_monthly_volume, 0, false, false, true
FROM outlet_peer_groups
JOIN peer_sku_penetration USING (peer_group)
ANTI JOIN silver_transactions USING (outlet_id, sku_id)
JOIN (SELECT DISTINCT outlet_id, yr, mon, distributor_id FROM silver_transactions) USING (outlet_id)
WHERE is_core AND median_monthly_volume > 0
