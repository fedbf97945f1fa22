WITH leaders AS (
    SELECT cik, list(DISTINCT ip) AS audience
    FROM tracked_visits
    GROUP BY cik
    ORDER BY count(*) DESC, cik
    LIMIT 20
)
SELECT
    a.cik AS cik_a,
    b.cik AS cik_b,
    len(list_distinct(a.audience || b.audience)) AS either_visitors,
    len(a.audience) + len(b.audience) - either_visitors AS shared_visitors
FROM leaders AS a
JOIN leaders AS b ON a.cik < b.cik
