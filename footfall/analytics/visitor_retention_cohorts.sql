WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cik, cohort_month) AS cohort_size
    FROM (SELECT cik, ip, min(month_start) AS cohort_month FROM tracked_visits GROUP BY ALL)
)
SELECT
    cik,
    cohort_month,
    date_diff('month', cohort_month, month_start)::INT AS months_later,
    count(DISTINCT ip) AS visitors,
    cohort_size,
    visitors / cohort_size AS retention
FROM tracked_visits
JOIN members USING (cik, ip)
GROUP BY cik, cohort_month, months_later, cohort_size
