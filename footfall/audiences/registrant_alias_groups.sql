WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT a.cik, b.cik AS other
    FROM name_entries AS a
    JOIN name_entries AS b USING (company_name)
    WHERE company_name <> ''
),
reachable (cik, other) AS (
    SELECT cik, cik FROM name_entries
    UNION
    SELECT reachable.cik, links.other FROM reachable JOIN links ON links.cik = reachable.other
),
grouped AS (
    SELECT cik, min(other) AS group_cik, count(*) AS group_size FROM reachable GROUP BY cik
),
audiences AS (
    SELECT group_cik, count(DISTINCT ip) AS visitors FROM visits JOIN grouped USING (cik) GROUP BY ALL
)
SELECT cik, group_cik, group_size, coalesce(visitors, 0) AS group_visitors
FROM grouped
LEFT JOIN audiences USING (group_cik)
