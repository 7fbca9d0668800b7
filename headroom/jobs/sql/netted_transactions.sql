-- The accepted sales lines, netted per outlet, month, distributor and product.
SELECT outlet_id, yr, mon, distributor_id, sku_id, sum(volume_liters) AS volume_liters,
       sum(total_bill_value) AS total_bill_value, count(*) AS line_count, bool_or(volume_liters < 0) AS is_return
FROM tagged_transactions
WHERE rejection_reason = ''
GROUP BY ALL
