SELECT
    cik,
    (row_number() OVER (PARTITION BY cik ORDER BY visitors DESC, accession))::INT AS rank,
    accession,
    visitors,
    visitors / audience AS reach
FROM (SELECT cik, accession, count(DISTINCT ip) AS visitors FROM tracked_visits GROUP BY ALL)
JOIN (SELECT cik, count(DISTINCT ip) AS audience FROM tracked_visits GROUP BY ALL) USING (cik)
QUALIFY rank <= 3
