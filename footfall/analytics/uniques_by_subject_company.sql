SELECT day_label, subject_cik AS cik, count(DISTINCT ip) AS unique_requests
FROM visits
WHERE subject_cik IN (SELECT cik FROM tracked)
GROUP BY day_label, subject_cik
