SELECT
    day_label,
    coalesce(status // 100 || 'xx', 'unknown') AS status_class,
    count(*) AS requests,
    sum(size) AS total_size,
    count(*) / sum(count(*)) OVER (PARTITION BY day_label) AS share
FROM requests
GROUP BY day_label, status_class
