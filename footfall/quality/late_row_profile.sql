SELECT
    days_late,
    count(*) AS requests,
    count(DISTINCT log_file) AS files,
    sum(count(*)) OVER (ORDER BY days_late) / sum(count(*)) OVER () AS cumulative_share
FROM (
    SELECT log_file, (try_strptime(log_file[4:11], '%Y%m%d')::DATE - request_time::DATE)::INT AS days_late
    FROM requests
    WHERE regexp_full_match(log_file, 'log[0-9]{8}\.csv') AND log_file NOT LIKE 'log0000%'
)
WHERE days_late IS NOT NULL
GROUP BY days_late
