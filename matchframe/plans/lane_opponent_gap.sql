-- lane opponent gap: DuckDB statement of the job's result over the landed tables.
WITH kt_valid AS (
    SELECT *, replace(replace(replace(regexp_extract(file_path, '[^/]*$'), 'match_', ''), '_timeline', ''), '.json', '') AS match_id, CASE WHEN (length(file_path) - length(regexp_extract(file_path, '[^/]*$'))) > instr(file_path, '/') THEN substr(file_path, instr(file_path, '/') + 1, (length(file_path) - length(regexp_extract(file_path, '[^/]*$'))) - instr(file_path, '/') - 1) ELSE '' END AS folder
    FROM match_timelines WHERE metadata IS NOT NULL AND info IS NOT NULL
),
kt AS (
    SELECT * FROM kt_valid
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY landed_at, file_path) = 1
),
fr_rows AS (
    SELECT match_id, metadata, fr, CAST(i - 1 AS INTEGER) AS frame_idx
    FROM (SELECT match_id, metadata, unnest(info.frames) AS fr, generate_subscripts(info.frames, 1) AS i FROM kt)
),
snaps AS (
    SELECT match_id, frame_idx, TRY_CAST(en.key AS INTEGER) AS participant_id,
           en.value.minionsKilled AS cs, en.value.totalGold AS gold
    FROM (SELECT match_id, frame_idx, unnest(map_entries(fr.participantFrames)) AS en FROM fr_rows)
    WHERE TRY_CAST(en.key AS INTEGER) IS NOT NULL
),
km_valid AS (
    SELECT *, replace(replace(replace(regexp_extract(file_path, '[^/]*$'), 'match_', ''), '_timeline', ''), '.json', '') AS match_id, CASE WHEN (length(file_path) - length(regexp_extract(file_path, '[^/]*$'))) > instr(file_path, '/') THEN substr(file_path, instr(file_path, '/') + 1, (length(file_path) - length(regexp_extract(file_path, '[^/]*$'))) - instr(file_path, '/') - 1) ELSE '' END AS folder
    FROM match_docs WHERE metadata IS NOT NULL AND info IS NOT NULL
),
km AS (
    SELECT * FROM km_valid
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY landed_at, file_path) = 1
),
fp AS (
    SELECT match_id, CAST(i AS INTEGER) AS participant_id, metadata.participants[i] AS puuid,
           info.gameId AS game_id, info.gameMode AS game_mode, info.gameDuration AS duration_s,
           p.championName AS champion_name, p.individualPosition AS position, p.challenges.kda AS kda,
           p.totalMinionsKilled AS lane_cs, p.neutralMinionsKilled AS neutral_cs, p.teamId AS team_id,
           epoch_ms(info.gameCreation) AS game_start
    FROM (SELECT match_id, metadata, info, unnest(info.participants) AS p,
                 generate_subscripts(info.participants, 1) AS i FROM km)
),
lanes AS (
    SELECT match_id, position,
           count(*) FILTER (WHERE team_id = 100) AS n_blue, count(*) FILTER (WHERE team_id = 200) AS n_red,
           max(participant_id) FILTER (WHERE team_id = 100) AS blue_participant_id,
           max(participant_id) FILTER (WHERE team_id = 200) AS red_participant_id
    FROM fp WHERE game_mode = 'CLASSIC' AND position IN ('TOP', 'JUNGLE', 'MIDDLE', 'BOTTOM', 'UTILITY')
    GROUP BY match_id, position
),
at_min AS (
    SELECT match_id, participant_id,
           max(cs) FILTER (WHERE frame_idx = 10) AS cs_10, max(gold) FILTER (WHERE frame_idx = 10) AS gold_10,
           max(cs) FILTER (WHERE frame_idx = 15) AS cs_15, max(gold) FILTER (WHERE frame_idx = 15) AS gold_15
    FROM snaps WHERE frame_idx IN (10, 15) GROUP BY match_id, participant_id
)
SELECT l.match_id, l.position, l.blue_participant_id, l.red_participant_id,
       b.cs_10 - r.cs_10 AS cs_gap_10, b.gold_10 - r.gold_10 AS gold_gap_10,
       b.cs_15 - r.cs_15 AS cs_gap_15, b.gold_15 - r.gold_15 AS gold_gap_15
FROM lanes l
LEFT JOIN at_min b ON b.match_id = l.match_id AND b.participant_id = l.blue_participant_id
LEFT JOIN at_min r ON r.match_id = l.match_id AND r.participant_id = l.red_participant_id
WHERE l.n_blue = 1 AND l.n_red = 1
