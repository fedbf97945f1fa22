SELECT
    file_id,
    file_name,
    regexp_full_match(file_name, 'log201[0-9]{5}\.csv') AS name_ok,
    row_number() OVER (PARTITION BY file_name ORDER BY arrived_at DESC, file_id DESC) > 1 AS superseded,
    count(line_no) AS total_lines,
    count(request_time) AS accepted_lines,
    count(request_time) - count(DISTINCT line_text) FILTER (request_time IS NOT NULL) AS repeated_lines,
    if(name_ok, count(*) FILTER (strftime(request_time, '%Y%m%d') < file_name[4:11]), NULL) AS late_lines
FROM log_files
LEFT JOIN parsed_lines USING (file_id)
GROUP BY file_id, file_name, arrived_at
