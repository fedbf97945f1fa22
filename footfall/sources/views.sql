-- The cleaned views of a dataset's tables that all SQL definitions start from.
WITH log_rows AS (
    SELECT
        log_file,
        nullif(ip, '') AS ip,
        CASE
            WHEN regexp_full_match(req_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                AND regexp_full_match(req_time, '([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]')
                AND req_date NOT LIKE '0000%'
            THEN try_strptime(req_date || ' ' || req_time, '%Y-%m-%d %H:%M:%S')
        END AS request_time,
        accession,
        string_split(accession, '-')[1] AS cik,
        regexp_replace(string_split(access_log.cik, '-')[1], '\.0$', '') AS subject,
        CASE
            WHEN regexp_full_match(doc_size, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                AND isfinite(try_cast(doc_size AS DOUBLE))
            THEN try_cast(doc_size AS DOUBLE)
            ELSE 0
        END AS size,
        if(regexp_full_match(status_code, '[1-5][0-9]{2}(\.0)?'), status_code[1:3], NULL)::INT AS status,
        idx IS NOT DISTINCT FROM '1.0' AS index_page,
        crawler IS NOT DISTINCT FROM '1.0' AS declared
    FROM access_log
),
requests AS (
    SELECT
        *,
        CASE
            WHEN regexp_full_match(subject, '[0-9]+')
            THEN repeat('0', greatest(10 - length(subject), 0)) || subject
        END AS subject_cik,
        date_trunc('hour', request_time + INTERVAL 30 MINUTE) AS hour_label,
        (request_time + INTERVAL 750 MINUTE)::DATE AS day_label,
        date_trunc('month', request_time + INTERVAL 750 MINUTE)::DATE AS month_start
    FROM log_rows
    WHERE request_time IS NOT NULL
),
visits AS (
    SELECT * FROM requests WHERE ip IS NOT NULL
),
list_entries AS (
    SELECT
        edition,
        repeat('0', greatest(10 - length(trim(cik, ' ')), 0)) || trim(cik, ' ') AS key,
        nullif(trim(company_name, ' '), '') AS company_name,
        nullif(trim(ticker, ' '), '') AS ticker,
        nullif(trim(exchange_name, ' '), '') AS exchange_name,
        nullif(trim(sic, ' '), '') AS sic
    FROM (
        SELECT 'current' AS edition, * FROM tracked_companies
        UNION ALL
        SELECT 'next', * FROM tracked_revision
    )
    WHERE trim(cik, ' ') <> ''
    QUALIFY line_no = max(line_no) OVER (PARTITION BY edition, key)
),
tracked AS (
    SELECT key AS cik, * EXCLUDE (key, edition) FROM list_entries WHERE edition = 'current'
),
tracked_next AS (
    SELECT key AS cik, * EXCLUDE (key, edition) FROM list_entries WHERE edition = 'next'
),
tracked_visits AS (
    SELECT * FROM visits WHERE cik IN (SELECT cik FROM tracked)
),
labelled_visits AS (
    SELECT 'hourly' AS grain, hour_label AS date_time, cik, ip FROM tracked_visits
    UNION ALL
    SELECT 'daily', day_label, cik, ip FROM tracked_visits
    UNION ALL
    SELECT 'monthly', month_start, cik, ip FROM tracked_visits
),
cells AS (
    SELECT grain, date_time, cik, count(DISTINCT ip) AS unique_requests, count(*) AS requests
    FROM labelled_visits
    GROUP BY ALL
),
readings AS (
    SELECT cik, ip, count(*) OVER (PARTITION BY cik) AS audience
    FROM (SELECT DISTINCT cik, ip FROM tracked_visits WHERE NOT declared)
),
peers AS (
    SELECT *, (row_number() OVER (PARTITION BY cik ORDER BY similarity DESC, peer_cik))::INT AS rank
    FROM (
        SELECT
            own.cik,
            peer.cik AS peer_cik,
            count(*) AS shared_visitors,
            count(*) / (own.audience + peer.audience - count(*)) AS similarity
        FROM readings AS own
        JOIN readings AS peer ON own.ip = peer.ip AND own.cik <> peer.cik
        GROUP BY own.cik, own.audience, peer.cik, peer.audience
    )
),
name_entries AS (
    SELECT
        line_no,
        regexp_extract(line_text, '^(.*): *([0-9]+) *:?$', 2) AS cik,
        trim(regexp_extract(line_text, '^(.*): *([0-9]+) *:?$', 1), ' ') AS company_name
    FROM name_lookup
    WHERE regexp_matches(line_text, ': *[0-9]+ *:?$')
),
company_names AS (
    SELECT cik, arg_min(company_name, line_no) AS company_name FROM name_entries GROUP BY cik
),
daily_deliveries AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY file_name ORDER BY arrived_at DESC, file_id DESC
        ) = 1 AS in_force
    FROM log_files
    WHERE regexp_full_match(file_name, 'log201[0-9]{5}\.csv')
),
parsed_lines AS (
    SELECT
        *,
        CASE
            WHEN len(fields) >= 9
                AND regexp_full_match(fields[2], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                AND regexp_full_match(fields[3], '([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]')
                AND fields[2] NOT LIKE '0000%'
            THEN try_strptime(fields[2] || ' ' || fields[3], '%Y-%m-%d %H:%M:%S')
        END AS request_time,
        nullif(fields[1], '') AS ip,
        nullif(fields[6], '') AS accession,
        string_split(nullif(fields[6], ''), '-')[1] AS cik,
        CASE
            WHEN regexp_full_match(fields[9], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                AND isfinite(try_cast(fields[9] AS DOUBLE))
            THEN try_cast(fields[9] AS DOUBLE)
            ELSE 0
        END AS size
    FROM (SELECT *, string_split(line_text, ',') AS fields FROM log_lines)
),
daily_lines AS (
    SELECT * FROM parsed_lines JOIN daily_deliveries USING (file_id)
),
requests_in_force AS (
    SELECT request_time, ip, cik, size FROM requests
    WHERE log_file NOT IN (SELECT file_name FROM daily_deliveries)
    UNION ALL
    SELECT request_time, ip, cik, size FROM daily_lines
    WHERE in_force AND request_time IS NOT NULL
),
readable_forms AS (
    SELECT
        *,
        try_strptime(left(date_time_range, 16), '%Y-%m-%d %H:%M') AS range_start,
        try_strptime(right(date_time_range, 16), '%Y-%m-%d %H:%M') AS range_end
    FROM range_requests
    WHERE regexp_full_match(date_time_range, '\d{4}-\d\d-\d\d \d\d:\d\d - \d{4}-\d\d-\d\d \d\d:\d\d')
        AND NOT regexp_matches(date_time_range, '0000-| 24:')
        AND range_start IS NOT NULL
        AND range_end IS NOT NULL
),
served_forms AS (
    SELECT *, if(range_end > range_start + INTERVAL 7 DAY, 'daily', 'hourly') AS grain
    FROM readable_forms
    WHERE range_start <= range_end
),
presets (preset, grain, range_start, range_end) AS (
    VALUES
        ('Today', 'hourly', '2017-06-16 08:00:00', '2017-06-16 08:00:00'),
        ('Yesterday', 'hourly', '2017-06-15 08:00:00', '2017-06-15 08:00:00'),
        ('Last 7 Days', 'hourly', '2017-06-10 08:00:00', '2017-06-16 08:00:00'),
        ('Last 30 Days', 'daily', '2017-05-18 08:00:00', '2017-06-16 08:00:00'),
        ('This Month', 'daily', '2017-06-01 00:00:00', '2017-06-30 23:59:00'),
        ('Last Month', 'daily', '2017-05-01 00:00:00', '2017-05-31 23:59:00')
)
