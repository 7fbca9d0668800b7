SELECT yr, mon, tag, count(*) AS line_count
FROM (SELECT yr, mon, unnest(string_split(rejection_reason, '; ')) AS tag FROM tagged_transactions)
WHERE tag <> ''
GROUP BY ALL
