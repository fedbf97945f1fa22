WITH headers AS (
    SELECT file_id, arg_min(fields, line_no) AS names FROM daily_lines GROUP BY file_id
),
usable AS (
    SELECT file_id, [list_position(names, name) FOR name IN required] AS positions
    FROM headers, (SELECT ['ip', 'date', 'time', 'zone', 'cik', 'accession', 'size'] AS required)
    WHERE list_sort([name FOR name IN names IF list_contains(required, name)]) = list_sort(required)
),
moved AS (
    SELECT
        file_id,
        line_no,
        if(len(fields) >= list_max(positions), [fields[place] FOR place IN positions], NULL) AS own
    FROM daily_lines
    LEFT JOIN usable USING (file_id)
    WHERE request_time IS NULL
),
timed AS (
    SELECT
        *,
        CASE
            WHEN regexp_full_match(own[2], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                AND regexp_full_match(own[3], '([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]')
                AND own[2] NOT LIKE '0000%'
            THEN try_strptime(own[2] || ' ' || own[3], '%Y-%m-%d %H:%M:%S')
        END AS request_time
    FROM moved
)
SELECT
    file_id,
    line_no,
    request_time IS NOT NULL AS recovered,
    request_time,
    if(recovered, nullif(own[1], ''), NULL) AS ip,
    if(recovered, nullif(own[6], ''), NULL) AS accession,
    CASE
        WHEN NOT recovered THEN NULL
        WHEN regexp_full_match(own[7], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(try_cast(own[7] AS DOUBLE))
        THEN try_cast(own[7] AS DOUBLE)
        ELSE 0
    END AS doc_size
FROM timed
