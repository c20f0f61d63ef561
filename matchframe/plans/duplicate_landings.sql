-- duplicate landings: DuckDB statement of the job's result over the landed tables.
WITH landed AS (
    SELECT 'match' AS kind, file_path, landed_at, replace(replace(replace(regexp_extract(file_path, '[^/]*$'), 'match_', ''), '_timeline', ''), '.json', '') AS match_id, metadata IS NOT NULL AND info IS NOT NULL AS valid FROM match_docs
    UNION ALL
    SELECT 'timeline' AS kind, file_path, landed_at, replace(replace(replace(regexp_extract(file_path, '[^/]*$'), 'match_', ''), '_timeline', ''), '.json', '') AS match_id, metadata IS NOT NULL AND info IS NOT NULL AS valid FROM match_timelines
)
SELECT kind, file_path, count(*) AS n_rows, count(DISTINCT landed_at) AS n_times,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM landed GROUP BY kind, file_path HAVING count(*) >= 2
