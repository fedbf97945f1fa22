SELECT cik AS accession_cik, subject_cik, count(*) AS requests, count(DISTINCT accession) AS documents
FROM requests
WHERE cik <> subject_cik
GROUP BY ALL
