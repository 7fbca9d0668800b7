SELECT dataset, split_part(tag, ':', 1) AS check_type, count(*) AS row_count
FROM (SELECT dataset, unnest(string_split(rejection_reason, '; ')) AS tag FROM dataset_reasons)
WHERE tag <> ''
GROUP BY ALL
