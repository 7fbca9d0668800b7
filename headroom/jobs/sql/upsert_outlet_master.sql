WITH records AS (
    SELECT outlet_id, outlet_size, cooler_count, outlet_type, false AS is_new, '' AS file_name, row_id AS place
    FROM outlet_master
    UNION ALL
    SELECT fields[1], fields[2], try_cast(fields[3] AS INT), fields[4], true, file_name, line_no
    FROM export_records
    WHERE dataset = 'outlet_master' AND status = 'loaded'
), earlier AS (
    SELECT outlet_id, arg_max(COLUMNS(['outlet_size', 'cooler_count', 'outlet_type']), place)
    FROM records
    WHERE NOT is_new
    GROUP BY outlet_id
), merged AS (
    SELECT outlet_id, arg_max(COLUMNS(['outlet_size', 'cooler_count', 'outlet_type']), (is_new, file_name, place))
    FROM records
    WHERE outlet_id IS NOT NULL
    GROUP BY outlet_id
)
SELECT merged.*, CASE WHEN earlier.outlet_id IS NULL THEN 'inserted'
                      WHEN merged IS DISTINCT FROM earlier THEN 'updated' ELSE 'unchanged' END AS merge_action
FROM merged LEFT JOIN earlier ON earlier.outlet_id = merged.outlet_id
