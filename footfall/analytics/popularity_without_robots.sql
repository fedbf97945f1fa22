SELECT
    day_label,
    cik,
    count(DISTINCT ip) AS visitors,
    count(DISTINCT ip) FILTER (NOT robot) AS human_visitors
FROM (
    SELECT *, count(*) OVER that_date > 50 OR bool_or(declared) OVER that_date AS robot
    FROM visits
    WINDOW that_date AS (PARTITION BY ip, request_time::DATE)
)
WHERE cik IN (SELECT cik FROM tracked)
GROUP BY ALL
