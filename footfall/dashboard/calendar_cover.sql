WITH hours AS (
    SELECT
        request_id,
        hour_label,
        date_trunc('day', hour_label + INTERVAL 12 HOUR) AS day_label,
        date_trunc('month', hour_label + INTERVAL 12 HOUR) AS month_start
    FROM (
        SELECT
            *,
            unnest(
                generate_series(date_trunc('hour', range_start), range_end, INTERVAL 1 HOUR)
            ) AS hour_label
        FROM served_forms
    )
    WHERE hour_label >= range_start
),
graded AS (
    SELECT
        *,
        CASE
            WHEN count(*) OVER (PARTITION BY request_id, month_start) = 24 * day(last_day(month_start))
            THEN 'monthly'
            WHEN count(*) OVER (PARTITION BY request_id, day_label) = 24 THEN 'daily'
            ELSE 'hourly'
        END AS grain
    FROM hours
)
SELECT DISTINCT
    request_id,
    grain,
    CASE grain WHEN 'monthly' THEN month_start WHEN 'daily' THEN day_label ELSE hour_label END AS date_time
FROM graded
