WITH company_days AS (
    SELECT cik, day_label, count(DISTINCT ip) AS visitors
    FROM tracked_visits
    WHERE day_label BETWEEN '2017-05-01' AND '2017-06-30'
    GROUP BY ALL
),
series AS (
    SELECT cik, day_label, coalesce(visitors, 0) AS visitors
    FROM (
        SELECT cik, DATE '2017-05-01' + unnest(range(61))::INT AS day_label
        FROM (SELECT cik FROM company_days GROUP BY cik HAVING count(*) >= 10)
    )
    LEFT JOIN company_days USING (cik, day_label)
)
SELECT a.cik AS cik_a, b.cik AS cik_b, corr(a.visitors, b.visitors) AS correlation
FROM series AS a
JOIN series AS b ON a.day_label = b.day_label AND a.cik < b.cik
GROUP BY a.cik, b.cik
HAVING isfinite(correlation) AND correlation >= 0.7
