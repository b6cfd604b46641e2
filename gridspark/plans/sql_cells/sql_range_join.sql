WITH errors AS (SELECT *, row_number() OVER () AS copy FROM events WHERE event_type = 'error')
SELECT e.event_id, e.user_id, e.ts,
       count(f.ts) AS follower_count,
       count(*) FILTER (f.event_type = 'purchase') AS purchase_count,
       min(f.ts) AS first_follower_ts
FROM errors e
LEFT JOIN events f ON f.user_id = e.user_id AND f.ts > e.ts AND f.ts <= e.ts + INTERVAL 24 HOURS
GROUP BY e.copy, e.event_id, e.user_id, e.ts
