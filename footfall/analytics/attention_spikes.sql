WITH company_days AS (
    SELECT day_label, cik, count(DISTINCT ip) AS visitors FROM tracked_visits GROUP BY ALL
),
with_history AS (
    SELECT today.day_label, today.cik, today.visitors, coalesce(sum(earlier.visitors), 0) AS history
    FROM company_days AS today
    LEFT JOIN company_days AS earlier
        ON earlier.cik = today.cik AND today.day_label - earlier.day_label BETWEEN 1 AND 28
    GROUP BY ALL
),
top_documents AS (
    SELECT day_label, cik, accession AS top_accession, count(DISTINCT ip) AS top_visitors
    FROM tracked_visits
    GROUP BY day_label, cik, accession
    QUALIFY row_number() OVER (PARTITION BY day_label, cik ORDER BY top_visitors DESC, accession) = 1
)
SELECT day_label, cik, visitors, history / 28 AS baseline, top_accession, top_visitors
FROM with_history
JOIN top_documents USING (day_label, cik)
WHERE visitors >= 5 AND 28 * visitors >= 4 * history
