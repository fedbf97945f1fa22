SELECT
    request_id,
    (row_number() OVER (PARTITION BY request_id ORDER BY sum(unique_requests) DESC, cik))::INT AS rank,
    grain,
    cik,
    company_name,
    sum(unique_requests)::BIGINT AS sum_unique_requests
FROM served_forms
JOIN cells USING (grain)
JOIN company_names USING (cik)
WHERE date_time BETWEEN range_start AND range_end
GROUP BY request_id, grain, cik, company_name
QUALIFY rank <= 10
