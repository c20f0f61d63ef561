-- late files: DuckDB statement of the job's result over the landed tables.
WITH km_valid AS (
    SELECT *, replace(replace(replace(regexp_extract(file_path, '[^/]*$'), 'match_', ''), '_timeline', ''), '.json', '') AS match_id, CASE WHEN (length(file_path) - length(regexp_extract(file_path, '[^/]*$'))) > instr(file_path, '/') THEN substr(file_path, instr(file_path, '/') + 1, (length(file_path) - length(regexp_extract(file_path, '[^/]*$'))) - instr(file_path, '/') - 1) ELSE '' END AS folder
    FROM match_docs WHERE metadata IS NOT NULL AND info IS NOT NULL
),
km AS (
    SELECT * FROM km_valid
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY landed_at, file_path) = 1
),
landed AS (
    SELECT 'match' AS kind, file_path, landed_at, replace(replace(replace(regexp_extract(file_path, '[^/]*$'), 'match_', ''), '_timeline', ''), '.json', '') AS match_id, metadata IS NOT NULL AND info IS NOT NULL AS valid FROM match_docs
    UNION ALL
    SELECT 'timeline' AS kind, file_path, landed_at, replace(replace(replace(regexp_extract(file_path, '[^/]*$'), 'match_', ''), '_timeline', ''), '.json', '') AS match_id, metadata IS NOT NULL AND info IS NOT NULL AS valid FROM match_timelines
),
ends AS (SELECT match_id, info.gameCreation + info.gameDuration * 1000 AS end_ms FROM km),
d AS (
    SELECT l.kind, l.match_id, l.file_path, l.landed_at,
           (CAST(epoch_us(l.landed_at) AS DOUBLE) / 1000 - e.end_ms) / 86400000.0 AS delay_days
    FROM landed l JOIN ends e ON e.match_id = l.match_id WHERE l.valid
)
SELECT * FROM d WHERE delay_days > 7
