SELECT
    cik,
    seen + age::INT AS day_label,
    count(DISTINCT ip) FILTER (age < 7) AS uniques_7d,
    count(DISTINCT ip) AS uniques_30d
FROM (SELECT cik, ip, day_label AS seen, unnest(range(30)) AS age FROM tracked_visits)
WHERE day_label BETWEEN '2016-07-01' AND '2017-06-30'
GROUP BY ALL
