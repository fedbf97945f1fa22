WITH members AS (
    SELECT cik, ip, count(*) OVER (PARTITION BY cik) AS audience
    FROM (
        SELECT DISTINCT cik, ip FROM visits WHERE NOT declared AND regexp_full_match(cik, '[0-9]{10}')
    )
    QUALIFY audience >= 5
)
SELECT a.cik AS cik_a, b.cik AS cik_b, count(*) / (a.audience + b.audience - count(*)) AS similarity
FROM members AS a
JOIN members AS b ON a.ip = b.ip AND a.cik < b.cik
GROUP BY a.cik, a.audience, b.cik, b.audience
HAVING similarity >= 0.5
