SELECT
    from_cik,
    to_cik,
    count(*) AS moves,
    count(DISTINCT ip) AS visitors,
    count(*) / sum(count(*)) OVER (PARTITION BY from_cik) AS share
FROM (
    SELECT
        ip,
        lag(cik) OVER in_order AS from_cik,
        cik AS to_cik,
        request_time <= lag(request_time) OVER in_order + INTERVAL 30 MINUTE AS soon
    FROM tracked_visits
    WHERE NOT declared
    WINDOW in_order AS (PARTITION BY ip ORDER BY request_time, cik)
)
WHERE soon AND from_cik <> to_cik
GROUP BY from_cik, to_cik
