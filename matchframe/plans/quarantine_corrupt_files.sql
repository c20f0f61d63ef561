-- quarantine corrupt files: DuckDB statement of the job's result over the landed tables.
WITH landed AS (
    SELECT 'match' AS kind, file_path, landed_at, replace(replace(replace(regexp_extract(file_path, '[^/]*$'), 'match_', ''), '_timeline', ''), '.json', '') AS match_id, metadata IS NOT NULL AND info IS NOT NULL AS valid FROM match_docs
    UNION ALL
    SELECT 'timeline' AS kind, file_path, landed_at, replace(replace(replace(regexp_extract(file_path, '[^/]*$'), 'match_', ''), '_timeline', ''), '.json', '') AS match_id, metadata IS NOT NULL AND info IS NOT NULL AS valid FROM match_timelines
),
has_valid AS (SELECT DISTINCT kind, match_id FROM landed WHERE valid)
SELECT l.kind, l.file_path, l.landed_at, l.match_id, h.match_id IS NOT NULL AS has_valid_copy
FROM landed l LEFT JOIN has_valid h ON h.kind = l.kind AND h.match_id = l.match_id
WHERE NOT l.valid
