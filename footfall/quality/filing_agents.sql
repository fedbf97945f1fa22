SELECT
    cik,
    count(DISTINCT subject_cik) FILTER (subject_cik <> cik) AS clients,
    count(*) AS requests,
    count(*) FILTER (subject_cik <> cik) / count(*) AS client_share,
    cik IN (SELECT cik FROM tracked) AS tracked
FROM requests
WHERE subject_cik IS NOT NULL
GROUP BY cik
HAVING clients >= 3 AND client_share > 0.5
