-- load matches: DuckDB statement of the job's result over the landed tables.
WITH km_valid AS (
    SELECT *, replace(replace(replace(regexp_extract(file_path, '[^/]*$'), 'match_', ''), '_timeline', ''), '.json', '') AS match_id, CASE WHEN (length(file_path) - length(regexp_extract(file_path, '[^/]*$'))) > instr(file_path, '/') THEN substr(file_path, instr(file_path, '/') + 1, (length(file_path) - length(regexp_extract(file_path, '[^/]*$'))) - instr(file_path, '/') - 1) ELSE '' END AS folder
    FROM match_docs WHERE metadata IS NOT NULL AND info IS NOT NULL
),
km AS (
    SELECT * FROM km_valid
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY landed_at, file_path) = 1
),
nf AS (SELECT match_id, count(DISTINCT folder) AS n FROM km_valid GROUP BY match_id)
SELECT km.match_id, info.gameId AS game_id, info.gameMode AS game_mode, info.gameDuration AS duration_s,
       epoch_ms(info.gameCreation) AS game_start, CAST(coalesce(len(info.participants), 0) AS INTEGER) AS n_participants,
       CAST(nf.n AS INTEGER) AS n_folders
FROM km JOIN nf ON nf.match_id = km.match_id
