SELECT
    ip,
    request_time::DATE AS request_date,
    count(*) AS requests,
    count(DISTINCT cik) AS companies,
    bool_or(is_declared) AS declared,
    max(in_minute) AS peak_per_minute
FROM (
    SELECT
        ip,
        request_time,
        cik,
        declared AS is_declared,
        count(*) OVER (PARTITION BY ip, date_trunc('minute', request_time)) AS in_minute
    FROM visits
)
GROUP BY ip, request_date
HAVING count(*) > 50 OR bool_or(is_declared)
