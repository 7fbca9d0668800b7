WITH delivered AS (
    SELECT outlet_id, yr, mon, distributor_id, sku_id, volume_liters, total_bill_value
    FROM bronze_ingest_transactions
    WHERE regexp_full_match(outlet_id, 'OUT_\d{5,}') AND regexp_full_match(sku_id, 'SKU_\d{2}')
      AND regexp_full_match(distributor_id, 'DIST_(W|C|NW|S)_\d{2}')
      AND yr IS NOT NULL AND mon IS NOT NULL AND abs(volume_liters) <= 10000 AND volume_liters <> 0
      AND isfinite(total_bill_value) AND outlet_id IN (SELECT outlet_id FROM outlet_master)
    EXCEPT
    SELECT outlet_id, yr, mon, distributor_id, sku_id, volume_liters, total_bill_value FROM transactions_history
), lines AS (
    SELECT * EXCLUDE (rejection_reason), false AS is_new FROM tagged_transactions WHERE rejection_reason = ''
    UNION ALL SELECT *, true FROM delivered
)
SELECT outlet_id, yr, mon, distributor_id, sku_id, sum(volume_liters) AS volume_liters,
       sum(total_bill_value) AS total_bill_value, bool_or(volume_liters < 0) AS is_return,
       if(bool_and(is_new), 'inserted', if(bool_or(is_new), 'updated', 'unchanged')) AS merge_action
FROM lines
GROUP BY ALL
