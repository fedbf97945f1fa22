SELECT
    file_id,
    line_no,
    CASE
        WHEN trim(line_text, ' ') = '' THEN 'blank'
        WHEN fields[1:3] = ['ip', 'date', 'time'] THEN 'header'
        WHEN len(fields) < 9 THEN 'short'
        ELSE 'bad_time'
    END AS reason,
    line_text
FROM daily_lines
WHERE request_time IS NULL
