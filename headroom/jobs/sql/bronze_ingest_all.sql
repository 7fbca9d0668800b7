SELECT dataset, count(DISTINCT file_name) AS files,
       count(*) FILTER (status = 'skipped') AS skipped_lines,
       count(*) FILTER (status = 'malformed') AS malformed_lines,
       count(*) FILTER (status = 'loaded') AS loaded_rows,
       coalesce(sum(len(fields) - list_count(fields)) FILTER (status = 'loaded'), 0)::BIGINT AS null_fields
FROM export_records
GROUP BY dataset
