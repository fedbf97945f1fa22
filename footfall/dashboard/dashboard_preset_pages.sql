WITH series AS (
    SELECT
        preset,
        grain,
        cik,
        company_name,
        sum(unique_requests)::BIGINT AS sum_unique_requests,
        max(unique_requests) AS most,
        list({x: epoch_ms(date_time), visitors: unique_requests} ORDER BY date_time) AS points
    FROM presets
    JOIN cells USING (grain)
    JOIN company_names USING (cik)
    WHERE date_time BETWEEN range_start::TIMESTAMP AND range_end::TIMESTAMP
    GROUP BY ALL
),
leaders AS (
    SELECT *, row_number() OVER (PARTITION BY preset ORDER BY sum_unique_requests DESC, cik) AS place
    FROM series
    QUALIFY place <= 10
)
SELECT
    preset,
    place::INT AS rank,
    grain,
    cik,
    company_name,
    sum_unique_requests,
    [{x: point.x, visitors: point.visitors, y: point.visitors / peak} FOR point IN points] AS data
FROM (SELECT *, max(most) OVER (PARTITION BY preset) AS peak FROM leaders)
