SELECT row_id, holiday_date, holiday_name, holiday_type FROM holiday_list
UNION ALL
SELECT (SELECT coalesce(max(row_id), 0) FROM holiday_list) + row_number() OVER (ORDER BY file_name, line_no),
       fields[1], fields[2], fields[3]
FROM export_records WHERE dataset = 'holiday_list' AND status = 'loaded'
