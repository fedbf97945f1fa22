SELECT
    coalesce(stored.cik, edition.cik) AS cik,
    CASE
        WHEN stored.cik IS NULL THEN 'insert'
        WHEN edition.cik IS NULL THEN 'delete'
        WHEN stored.company_name IS DISTINCT FROM edition.company_name THEN 'update'
        WHEN stored.ticker IS DISTINCT FROM edition.ticker THEN 'update'
        ELSE 'keep'
    END AS action,
    stored.company_name AS old_name,
    stored.ticker AS old_ticker,
    edition.company_name AS new_name,
    edition.ticker AS new_ticker
FROM tracked AS stored
FULL JOIN tracked_next AS edition ON stored.cik = edition.cik
