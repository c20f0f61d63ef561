-- load timelines: DuckDB statement of the job's result over the landed tables.
WITH kt_valid AS (
    SELECT *, replace(replace(replace(regexp_extract(file_path, '[^/]*$'), 'match_', ''), '_timeline', ''), '.json', '') AS match_id, CASE WHEN (length(file_path) - length(regexp_extract(file_path, '[^/]*$'))) > instr(file_path, '/') THEN substr(file_path, instr(file_path, '/') + 1, (length(file_path) - length(regexp_extract(file_path, '[^/]*$'))) - instr(file_path, '/') - 1) ELSE '' END AS folder
    FROM match_timelines WHERE metadata IS NOT NULL AND info IS NOT NULL
),
kt AS (
    SELECT * FROM kt_valid
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY landed_at, file_path) = 1
)
SELECT match_id, info.gameId AS game_id, CAST(coalesce(len(metadata.participants), 0) AS INTEGER) AS roster_size,
       CAST(coalesce(len(info.frames), 0) AS INTEGER) AS n_frames,
       CAST(coalesce(list_sum(list_transform(info.frames, lambda f: coalesce(len(f.events), 0))), 0) AS BIGINT) AS n_events,
       CAST(coalesce(list_sum(list_transform(info.frames, lambda f:
            coalesce(len(list_filter(f.events, lambda e: e.type = 'CHAMPION_KILL')), 0))), 0) AS BIGINT) AS n_kill_events
FROM kt
