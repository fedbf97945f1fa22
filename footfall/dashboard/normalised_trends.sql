WITH chosen AS (
    SELECT unnest(['0007300417', '0008152093', '0006408871', '0009027560']) AS cik
),
points AS (
    SELECT cik, epoch_ms(date_time) AS x, unique_requests / max(unique_requests) OVER () AS y
    FROM cells
    JOIN chosen USING (cik)
    WHERE grain = 'daily' AND date_time BETWEEN '2017-06-04' AND '2017-06-16'
)
SELECT cik, company_name, coalesce(data, []) AS data
FROM chosen
LEFT JOIN company_names USING (cik)
LEFT JOIN (SELECT cik, list({x: x, y: y} ORDER BY x) AS data FROM points GROUP BY cik) USING (cik)
