SELECT
    grid_minutes,
    strftime(
        midnight + to_minutes((seconds + 30 * grid_minutes) // (60 * grid_minutes) * grid_minutes),
        '%Y-%m-%d %H:%M:%S'
    ) AS label,
    count(*) AS requests,
    sum(size) AS total_size
FROM (
    SELECT
        size,
        request_time::DATE::TIMESTAMP AS midnight,
        date_diff('second', midnight, request_time) AS seconds,
        unnest([1, 7]) AS grid_minutes
    FROM requests
)
GROUP BY ALL
