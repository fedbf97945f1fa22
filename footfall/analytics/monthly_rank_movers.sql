WITH ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY month_start ORDER BY visitors DESC, cik))::INT AS rank
    FROM (SELECT month_start, cik, count(DISTINCT ip) AS visitors FROM tracked_visits GROUP BY ALL)
)
SELECT
    this.*,
    earlier.visitors AS previous_visitors,
    earlier.rank AS previous_rank,
    earlier.rank - this.rank AS rank_gain,
    this.visitors / earlier.visitors AS growth
FROM ranked AS this
LEFT JOIN ranked AS earlier
    ON earlier.cik = this.cik AND earlier.month_start + INTERVAL 1 MONTH = this.month_start
