SELECT happened_at::DATE AS day,
       (sum(coalesce(amount, 0)) FILTER (channel = 'web'))::DECIMAL(22, 2) AS web,
       (sum(coalesce(amount, 0)) FILTER (channel = 'api'))::DECIMAL(22, 2) AS api,
       (sum(coalesce(amount, 0)) FILTER (channel = 'partner'))::DECIMAL(22, 2) AS partner,
       (sum(coalesce(amount, 0)) FILTER (channel = 'store'))::DECIMAL(22, 2) AS store,
       (sum(coalesce(amount, 0)) FILTER (coalesce(channel, '') = ''))::DECIMAL(22, 2) AS unnamed
FROM frame_rows
WHERE happened_at IS NOT NULL
GROUP BY ALL
