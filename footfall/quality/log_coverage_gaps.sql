SELECT
    hour_label + INTERVAL 1 HOUR AS gap_start,
    next_label - INTERVAL 1 HOUR AS gap_end,
    date_diff('hour', hour_label, next_label) - 1 AS missing_hours
FROM (
    SELECT hour_label, lead(hour_label) OVER (ORDER BY hour_label) AS next_label
    FROM requests
)
WHERE missing_hours > 0
