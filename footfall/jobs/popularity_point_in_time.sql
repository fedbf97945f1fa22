WITH sightings AS (
    SELECT
        day_label,
        cik,
        min(greatest(
            request_time::DATE,
            CASE
                WHEN regexp_full_match(log_file, 'log[0-9]{8}\.csv')
                THEN try_cast(log_file[4:7] || '-' || log_file[8:9] || '-' || log_file[10:11] AS DATE)
            END
        )) AS known_from
    FROM tracked_visits
    GROUP BY day_label, cik, ip
)
SELECT
    day_label,
    cik,
    known_from,
    lead(known_from) OVER in_order AS known_until,
    (sum(count(*)) OVER in_order)::BIGINT AS visitors
FROM sightings
GROUP BY day_label, cik, known_from
WINDOW in_order AS (PARTITION BY day_label, cik ORDER BY known_from)
