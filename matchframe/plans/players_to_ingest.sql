-- players to ingest: DuckDB statement of the job's result over the landed tables.
WITH known AS (
    SELECT folder_name AS name FROM summoner_profiles
    UNION SELECT CASE WHEN (length(file_path) - length(regexp_extract(file_path, '[^/]*$'))) > instr(file_path, '/') THEN substr(file_path, instr(file_path, '/') + 1, (length(file_path) - length(regexp_extract(file_path, '[^/]*$'))) - instr(file_path, '/') - 1) ELSE '' END FROM match_docs
    UNION SELECT CASE WHEN (length(file_path) - length(regexp_extract(file_path, '[^/]*$'))) > instr(file_path, '/') THEN substr(file_path, instr(file_path, '/') + 1, (length(file_path) - length(regexp_extract(file_path, '[^/]*$'))) - instr(file_path, '/') - 1) ELSE '' END FROM match_timelines
)
SELECT request_id, summoner_name, requested_at FROM ingest_requests
WHERE summoner_name NOT IN (SELECT name FROM known WHERE name IS NOT NULL)
