SELECT preset, cik, grain, sum(unique_requests)::BIGINT AS sum_unique_requests
FROM presets
JOIN cells USING (grain)
WHERE date_time BETWEEN range_start::TIMESTAMP AND range_end::TIMESTAMP
GROUP BY ALL
