WITH listed AS (
    SELECT
        cik,
        tracked.company_name AS listed_name,
        company_names.company_name AS lookup_name,
        'abcdefghijklmnopqrstuvwxyz' AS letters
    FROM tracked
    LEFT JOIN company_names USING (cik)
)
SELECT
    cik,
    listed_name,
    lookup_name,
    CASE
        WHEN lookup_name IS NULL THEN 'unnamed'
        WHEN translate(listed_name, letters, upper(letters))
            = translate(lookup_name, letters, upper(letters))
        THEN 'same'
        ELSE 'different'
    END AS name_status,
    count(request_time) AS requests,
    max(request_time) AS last_request
FROM listed
LEFT JOIN requests USING (cik)
GROUP BY ALL
