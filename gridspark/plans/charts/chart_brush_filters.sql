SELECT 'number' AS chart_id, row_id
FROM frame_rows
WHERE score BETWEEN 20 AND 50 AND score NOT BETWEEN 30 AND 40
UNION ALL
SELECT 'time', row_id
FROM frame_rows
WHERE happened_at::DATE BETWEEN '2024-03-01' AND '2024-06-30'
  AND happened_at::DATE NOT BETWEEN '2024-04-10' AND '2024-04-20'
UNION ALL
SELECT 'text', row_id FROM frame_rows WHERE category NOT BETWEEN 'hosting' AND 'support'
