SELECT day_label, cik, cik NOT IN (SELECT cik FROM tracked) AS backfilled, unique_requests
FROM (SELECT day_label, cik, count(DISTINCT ip) AS unique_requests FROM visits GROUP BY ALL)
WHERE cik IN (SELECT cik FROM tracked_next)
