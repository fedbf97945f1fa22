WITH ages AS (
    SELECT
        accession,
        date_diff('second', min(first_read) OVER (PARTITION BY accession), first_read) // 86400 AS age
    FROM (SELECT accession, ip, min(request_time) AS first_read FROM tracked_visits GROUP BY ALL)
)
SELECT
    age::INT AS age_days,
    count(*) AS new_readers,
    count(DISTINCT accession) AS documents,
    sum(count(*)) OVER (ORDER BY age) / sum(count(*)) OVER () AS cumulative_share
FROM ages
GROUP BY age
