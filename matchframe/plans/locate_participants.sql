-- locate participants: DuckDB statement of the job's result over the landed tables.
WITH kt_valid AS (
    SELECT *, replace(replace(replace(regexp_extract(file_path, '[^/]*$'), 'match_', ''), '_timeline', ''), '.json', '') AS match_id, CASE WHEN (length(file_path) - length(regexp_extract(file_path, '[^/]*$'))) > instr(file_path, '/') THEN substr(file_path, instr(file_path, '/') + 1, (length(file_path) - length(regexp_extract(file_path, '[^/]*$'))) - instr(file_path, '/') - 1) ELSE '' END AS folder
    FROM match_timelines WHERE metadata IS NOT NULL AND info IS NOT NULL
),
kt AS (
    SELECT * FROM kt_valid
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY landed_at, file_path) = 1
),
located AS (
    SELECT puuid, match_id, CAST(min(i) AS INTEGER) AS participant_id
    FROM (SELECT match_id, unnest(metadata.participants) AS puuid, generate_subscripts(metadata.participants, 1) AS i FROM kt)
    WHERE puuid IS NOT NULL GROUP BY puuid, match_id
)
SELECT * FROM located
