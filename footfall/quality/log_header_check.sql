WITH headers AS (
    SELECT
        file_id,
        file_name,
        coalesce(string_split(arg_min(line_text, line_no), ','), []) AS found,
        ['ip', 'date', 'time', 'zone', 'cik', 'accession', 'size'] AS required
    FROM log_files
    LEFT JOIN log_lines USING (file_id)
    GROUP BY file_id, file_name
),
counted AS (
    SELECT
        *,
        [wanted FOR wanted IN required IF NOT list_contains(found, wanted)] AS missing,
        [wanted FOR wanted IN required IF len([1 FOR field IN found IF field = wanted]) > 1] AS repeated
    FROM headers
)
SELECT
    file_id,
    file_name,
    len(missing) + len(repeated) = 0 AS header_ok,
    if(header_ok, [(list_position(found, wanted) - 1)::INT FOR wanted IN required], NULL) AS positions,
    missing,
    repeated
FROM counted
