WITH parts AS (
    SELECT channel, label,
           unnest(regexp_extract(trim(label, ' '), '^([^ ]+) ([^ ]+) ([A-Z])-([0-9]{1,4})$',
                                 ['adjective', 'word', 'series', 'code']))
    FROM frame_rows
)
SELECT translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS noun, series,
       count(*) AS row_count, max(code::INT) AS max_code, max(length(label))::INT AS max_length,
       string_agg(DISTINCT channel, ',' ORDER BY channel) AS channels
FROM parts
WHERE series <> ''
GROUP BY ALL
