SELECT *, (row_number() OVER (ORDER BY sum_unique_requests DESC, cik))::INT AS rank
FROM (
    SELECT cik, company_name, count(DISTINCT (day_label, ip)) AS sum_unique_requests
    FROM tracked_visits
    JOIN company_names USING (cik)
    WHERE day_label BETWEEN '2017-06-04' AND '2017-06-16'
    GROUP BY ALL
)
QUALIFY rank <= 10
