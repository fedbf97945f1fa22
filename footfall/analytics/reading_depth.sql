SELECT
    month_start,
    cik,
    count(DISTINCT ip) AS visitors,
    count(DISTINCT ip) FILTER (NOT index_page AND (status // 100 = 2 OR status = 304)) AS readers,
    readers / visitors AS reader_share
FROM tracked_visits
GROUP BY month_start, cik
