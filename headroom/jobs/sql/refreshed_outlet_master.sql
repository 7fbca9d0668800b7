WITH delivered AS (
    SELECT fields[1] AS outlet_id FROM export_records WHERE dataset = 'outlet_master' AND status = 'loaded'
)
SELECT * FROM outlet_master ANTI JOIN delivered USING (outlet_id)
UNION ALL BY NAME
SELECT (SELECT coalesce(max(row_id), 0) FROM outlet_master) + row_number() OVER () AS row_id, * EXCLUDE merge_action
FROM upsert_outlet_master SEMI JOIN delivered USING (outlet_id)
