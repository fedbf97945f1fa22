SELECT
    request_id,
    CASE
        WHEN range_start IS NULL THEN 'malformed'
        WHEN range_start > range_end THEN 'reversed'
        ELSE 'ok'
    END AS status,
    range_start,
    range_end,
    epoch_ms(range_start) AS start_ms,
    epoch_ms(range_end) AS end_ms,
    grain
FROM range_requests
LEFT JOIN readable_forms USING (request_id)
LEFT JOIN (SELECT request_id, grain FROM served_forms) USING (request_id)
