-- document store: DuckDB statement of the job's result over the landed tables.
WITH landed AS (
    SELECT 'match' AS kind, file_path, landed_at, replace(replace(replace(regexp_extract(file_path, '[^/]*$'), 'match_', ''), '_timeline', ''), '.json', '') AS match_id, metadata IS NOT NULL AND info IS NOT NULL AS valid FROM match_docs
    UNION ALL
    SELECT 'timeline' AS kind, file_path, landed_at, replace(replace(replace(regexp_extract(file_path, '[^/]*$'), 'match_', ''), '_timeline', ''), '.json', '') AS match_id, metadata IS NOT NULL AND info IS NOT NULL AS valid FROM match_timelines
)
SELECT kind, match_id, arg_min(file_path, (landed_at, file_path)) AS file_path, min(landed_at) AS landed_at,
       count(*) AS copies
FROM landed WHERE valid GROUP BY kind, match_id
