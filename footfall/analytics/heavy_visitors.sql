SELECT
    month_start,
    ip,
    count(*) AS requests,
    (sum(count(*)) OVER (PARTITION BY month_start))::BIGINT AS month_requests
FROM visits
GROUP BY month_start, ip
QUALIFY 200 * count(*) >= month_requests
