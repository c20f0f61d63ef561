-- pair match timeline: DuckDB statement of the job's result over the landed tables.
WITH m AS (SELECT DISTINCT replace(replace(replace(regexp_extract(file_path, '[^/]*$'), 'match_', ''), '_timeline', ''), '.json', '') AS match_id FROM match_docs WHERE metadata IS NOT NULL AND info IS NOT NULL),
t AS (SELECT DISTINCT replace(replace(replace(regexp_extract(file_path, '[^/]*$'), 'match_', ''), '_timeline', ''), '.json', '') AS match_id FROM match_timelines WHERE metadata IS NOT NULL AND info IS NOT NULL)
SELECT m.match_id, t.match_id IS NOT NULL AS has_timeline FROM m LEFT JOIN t ON t.match_id = m.match_id
