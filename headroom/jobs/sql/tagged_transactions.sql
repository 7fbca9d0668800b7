-- Every raw sales line with its rejection reasons.
WITH lines AS (
    SELECT outlet_id, yr, mon, distributor_id, sku_id,
           if(isfinite(volume_liters), volume_liters, NULL) AS volume_liters,
           if(isfinite(total_bill_value), total_bill_value, NULL) AS total_bill_value
    FROM transactions_history
)
SELECT *, concat(
    if(regexp_full_match(coalesce(outlet_id, ''), '\s*'), 'NULL:outlet_id; ', ''),
    if(yr IS NULL, 'NULL:yr; ', ''),
    if(mon IS NULL, 'NULL:mon; ', ''),
    if(regexp_full_match(coalesce(distributor_id, ''), '\s*'), 'NULL:distributor_id; ', ''),
    if(regexp_full_match(coalesce(sku_id, ''), '\s*'), 'NULL:sku_id; ', ''),
    if(volume_liters IS NULL, 'NULL:volume_liters; ', ''),
    if(total_bill_value IS NULL, 'NULL:total_bill_value; ', ''),
    if(NOT regexp_full_match(outlet_id, 'OUT_\d{5,}'), 'FORMAT:outlet_id!~^OUT_\d{5,}$; ', ''),
    if(NOT regexp_full_match(distributor_id, 'DIST_(W|C|NW|S)_\d{2}'),
       'FORMAT:distributor_id!~^DIST_(W|C|NW|S)_\d{2}$; ', ''),
    if(NOT regexp_full_match(sku_id, 'SKU_\d{2}'), 'FORMAT:sku_id!~^SKU_\d{2}$; ', ''),
    if(abs(volume_liters) > 10000, 'RANGE:volume_liters<-10000.0or>10000.0; ', ''),
    if(outlet_id IN (SELECT outlet_id FROM outlet_master), '', 'REF_INTEGRITY:outlet_id→outlet_master.outlet_id; '),
    if(volume_liters = 0, 'ZERO_VOLUME:system_adjustment_or_fee; ', ''),
    if(row_number() OVER (PARTITION BY outlet_id, yr, mon, distributor_id, sku_id, volume_liters, total_bill_value) > 1,
       'DUPLICATE_RETRY:system_upload_failure; ', '')
) AS rejection_reason
FROM lines
