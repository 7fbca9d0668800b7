-- Every export line of a known dataset, with its fields and whether it is skipped, malformed or loaded.
WITH layouts(dataset, kinds) AS (
    VALUES ('transactions', ['text', 'int16', 'int8', 'text', 'text', 'decimal', 'decimal']),
           ('outlet_master', ['text', 'text', 'int8', 'text']),
           ('outlet_coordinates', ['text', 'decimal', 'decimal']),
           ('distributor_seasonality', ['text', 'int16', 'int8', 'text']),
           ('holiday_list', ['text', 'text', 'text'])
), split AS (
    SELECT dataset, file_name, line_no, kinds, regexp_replace(line_text, '\r$', '') AS body,
           [nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
            FOR f IN regexp_extract_all(body || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM export_lines JOIN layouts USING (dataset)
)
SELECT dataset, file_name, line_no, fields,
       CASE WHEN coalesce(body, '') = '' OR line_no = 1 THEN 'skipped'
            WHEN NOT regexp_full_match(body || ',', '(("([^"]|"")*"|[^",]*),)*') THEN 'malformed'
            WHEN len(fields) <> len(kinds) THEN 'malformed'
            WHEN list_bool_and(list_transform(fields, lambda f, i: f IS NULL OR CASE kinds[i]
                WHEN 'int16' THEN regexp_full_match(f, '[+-]?\d+') AND try_cast(f AS SMALLINT) IS NOT NULL
                WHEN 'int8' THEN regexp_full_match(f, '[+-]?\d+') AND try_cast(f AS TINYINT) IS NOT NULL
                WHEN 'decimal' THEN regexp_full_match(f, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                ELSE true END)) THEN 'loaded'
            ELSE 'malformed' END AS status
FROM split
