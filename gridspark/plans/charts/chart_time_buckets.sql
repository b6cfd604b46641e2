WITH units(unit, part) AS (VALUES
    ('year', 'year'),
    ('yearquarter', 'quarter'),
    ('yearmonth', 'month'),
    ('yearweek', 'week'),
    ('yearmonthdate', 'day'),
    ('yearmonthdatehours', 'hour'),
    ('yearmonthdatehoursminutes', 'minute'),
    ('yearmonthdatehoursminutesseconds', 'second')
),
buckets AS (
    SELECT unit, part,
           if(part = 'week',
              date_trunc('week', happened_at + INTERVAL 1 DAY) - INTERVAL 1 DAY,
              date_trunc(part, happened_at))::TIMESTAMP AS bucket_start,
           count(*) AS row_count
    FROM frame_rows, units
    WHERE happened_at IS NOT NULL
    GROUP BY ALL
)
SELECT unit, bucket_start,
       CASE part
           WHEN 'year' THEN strftime(bucket_start, '%Y')
           WHEN 'quarter' THEN strftime(bucket_start, '%Y Q') || quarter(bucket_start)
           WHEN 'month' THEN strftime(bucket_start, '%b %Y')
           WHEN 'week' THEN strftime(bucket_start, '%Y W%W')
           WHEN 'day' THEN strftime(bucket_start, '%b %d, %Y')
           WHEN 'hour' THEN strftime(bucket_start, '%b %d, %Y %I:%M %p')
           WHEN 'minute' THEN strftime(bucket_start, '%b %d, %Y %I:%M')
           ELSE strftime(bucket_start, '%b %d, %Y %I:%M:%S')
       END AS label,
       row_count
FROM buckets
