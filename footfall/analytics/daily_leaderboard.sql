SELECT
    day_label,
    (row_number() OVER (PARTITION BY day_label ORDER BY visitors DESC, cik))::INT AS rank,
    cik,
    company_name,
    visitors,
    share
FROM (
    SELECT *, visitors / sum(visitors) OVER (PARTITION BY day_label) AS share
    FROM (SELECT day_label, cik, count(DISTINCT ip) AS visitors FROM tracked_visits GROUP BY ALL)
)
JOIN company_names USING (cik)
QUALIFY rank <= 10
