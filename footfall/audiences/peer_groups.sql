WITH RECURSIVE links AS MATERIALIZED (
    SELECT cik, peer_cik FROM peers WHERE rank <= 3
    INTERSECT
    SELECT peer_cik, cik FROM peers WHERE rank <= 3
),
reachable (cik, other) AS (
    SELECT cik, cik FROM readings
    UNION
    SELECT reachable.cik, links.peer_cik FROM reachable JOIN links ON links.cik = reachable.other
)
SELECT cik, min(other) AS group_cik, count(*) AS group_size
FROM reachable
GROUP BY cik
