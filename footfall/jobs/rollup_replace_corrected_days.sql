SELECT
    (request_time + INTERVAL 750 MINUTE)::DATE AS day_label,
    cik,
    count(DISTINCT ip) AS unique_requests
FROM requests_in_force
WHERE ip IS NOT NULL AND cik IN (SELECT cik FROM tracked)
GROUP BY ALL
