WITH times AS (
    SELECT column_name,
           coalesce(
               try_strptime(text, [
                   '%Y-%m-%d', '%m/%d/%Y', '%d/%m/%Y', '%Y/%m/%d', '%Y-%m-%d %H:%M:%S',
                   '%m/%d/%Y %H:%M:%S', '%d/%m/%Y %H:%M:%S', '%Y/%m/%d %H:%M:%S',
                   '%B %d, %Y', '%d %b %Y', '%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S.%fZ'
               ]),
               make_timestamp(epoch_us(try_strptime(text, '%Y-%m-%dT%H:%M:%S.%f%z')))
           ) AS moment
    FROM sheet_rows UNPIVOT (text FOR column_name IN (day_text, stamp_text))
    WHERE text = trim(text)
)
SELECT column_name, moment::DATE AS day, count(*) AS row_count,
       min(moment) AS first_time, max(moment) AS last_time
FROM times
WHERE year(moment) = 2024
GROUP BY ALL
