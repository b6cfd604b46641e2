SELECT column_name,
       count(*) FILTER (text <> '') AS value_count,
       count(*) FILTER (regexp_full_match(
           regexp_replace(text, '\d+(_\d+)*', '1', 'g'),
           '(?i)\s*[+-]?((1\.?1?|\.1)(e[+-]?1)?|nan|inf|infinity)\s*'
       )) AS number_count,
       count(*) FILTER (text = trim(text) AND regexp_matches(text, '\d{4}') AND coalesce(
           year(try_strptime(text, [
               '%Y-%m-%d', '%m/%d/%Y', '%d/%m/%Y', '%Y/%m/%d', '%Y-%m-%d %H:%M:%S',
               '%m/%d/%Y %H:%M:%S', '%d/%m/%Y %H:%M:%S', '%Y/%m/%d %H:%M:%S',
               '%B %d, %Y', '%d %b %Y', '%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S.%fZ'
           ])),
           year(try_strptime(text, '%Y-%m-%dT%H:%M:%S.%f%z'))
       ) BETWEEN 1000 AND 9999) AS date_count,
       CASE WHEN value_count = 0 THEN 'STRING'
            WHEN number_count = value_count THEN 'NUMBER'
            WHEN date_count = value_count THEN 'DATE'
            ELSE 'STRING' END AS semantic_type
FROM (SELECT * EXCLUDE (row_id, batch_id) FROM sheet_rows)
UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
