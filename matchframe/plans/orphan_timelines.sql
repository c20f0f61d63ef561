-- orphan timelines: DuckDB statement of the job's result over the landed tables.
WITH t AS (SELECT replace(replace(replace(regexp_extract(file_path, '[^/]*$'), 'match_', ''), '_timeline', ''), '.json', '') AS match_id, landed_at FROM match_timelines WHERE metadata IS NOT NULL AND info IS NOT NULL),
m AS (SELECT DISTINCT replace(replace(replace(regexp_extract(file_path, '[^/]*$'), 'match_', ''), '_timeline', ''), '.json', '') AS match_id FROM match_docs WHERE metadata IS NOT NULL AND info IS NOT NULL)
SELECT match_id, count(*) AS n_copies, min(landed_at) AS first_landed_at
FROM t WHERE match_id NOT IN (SELECT match_id FROM m) GROUP BY match_id
