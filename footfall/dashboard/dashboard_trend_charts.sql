SELECT
    request_id,
    cik,
    epoch_ms(date_time) AS x,
    unique_requests / max(unique_requests) OVER (PARTITION BY request_id) AS y
FROM (SELECT *, unnest(list_distinct(checked_ciks)) AS cik FROM served_forms)
JOIN cells USING (grain, cik)
WHERE date_time BETWEEN range_start AND range_end
