SELECT
    (row_number() OVER (ORDER BY count(DISTINCT ip) DESC, cik))::INT AS rank,
    cik,
    company_name,
    count(DISTINCT ip) AS visitors,
    count(DISTINCT accession) AS documents
FROM visits
LEFT JOIN company_names USING (cik)
WHERE regexp_full_match(cik, '[0-9]{10}') AND cik NOT IN (SELECT cik FROM tracked)
GROUP BY cik, company_name
QUALIFY rank <= 100
