SELECT *, (row_number() OVER (ORDER BY window_uniques DESC, cik))::INT AS rank
FROM (
    SELECT
        cik,
        count(DISTINCT (hour_label, ip)) AS sum_unique_requests,
        count(DISTINCT ip) AS window_uniques
    FROM tracked_visits
    JOIN company_names USING (cik)
    WHERE hour_label BETWEEN '2017-06-03 08:00:00' AND '2017-06-16 08:00:00'
    GROUP BY cik
    ORDER BY sum_unique_requests DESC, cik
    LIMIT 20
)
QUALIFY rank <= 10
