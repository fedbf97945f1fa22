SELECT accession, cik, count(*) AS requests, count(DISTINCT ip) AS unique_requests
FROM tracked_visits
GROUP BY ALL
