WITH leaders AS (
    SELECT
        request_id,
        range_start,
        range_end,
        cik,
        company_name,
        sum(unique_requests)::BIGINT AS sum_unique_requests
    FROM served_forms
    JOIN cells USING (grain)
    JOIN company_names USING (cik)
    WHERE date_time BETWEEN range_start AND range_end
    GROUP BY request_id, range_start, range_end, cik, company_name
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY sum_unique_requests DESC, cik) <= 20
)
SELECT
    request_id,
    (row_number() OVER (PARTITION BY request_id ORDER BY window_uniques DESC, cik))::INT AS rank,
    * EXCLUDE (request_id)
FROM (
    SELECT
        request_id,
        cik,
        company_name,
        sum_unique_requests,
        count(DISTINCT ip) FILTER (hour_label BETWEEN range_start AND range_end) AS window_uniques
    FROM leaders
    JOIN tracked_visits USING (cik)
    GROUP BY ALL
)
QUALIFY rank <= 10
