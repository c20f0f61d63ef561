-- champion position farming: DuckDB statement of the job's result over the landed tables.
WITH km_valid AS (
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
           p.totalMinionsKilled AS lane_cs, p.neutralMinionsKilled AS neutral_cs,
           epoch_ms(info.gameCreation) AS game_start
    FROM (SELECT match_id, metadata, info, unnest(info.participants) AS p,
                 generate_subscripts(info.participants, 1) AS i FROM km)
),
fr AS (
    SELECT *, CASE WHEN duration_s = 0 THEN NULL
            ELSE CAST(lane_cs + neutral_cs AS DOUBLE) / (CAST(duration_s AS DOUBLE) / 60) END AS cs_per_minute FROM fp
),
report AS (
    SELECT *, CASE WHEN cs_per_minute >= 7.0 THEN 'good' WHEN cs_per_minute < 7.0 THEN 'improve' END AS advice,
           (CAST(duration_s AS DOUBLE) / 60) * 7 * 21 - (CAST(duration_s AS DOUBLE) / 60) * cs_per_minute * 21 AS gap_7,
           (CAST(duration_s AS DOUBLE) / 60) * 9 * 21 - (CAST(duration_s AS DOUBLE) / 60) * cs_per_minute * 21 AS gap_9,
           (CAST(duration_s AS DOUBLE) / 60) * 10 * 21 - (CAST(duration_s AS DOUBLE) / 60) * cs_per_minute * 21 AS gap_10
    FROM fr
)
SELECT champion_name, position, count(*) AS n, avg(cs_per_minute) AS avg_cs_per_minute,
       min(cs_per_minute) AS min_cs_per_minute, max(cs_per_minute) AS max_cs_per_minute
FROM report WHERE game_mode = 'CLASSIC' AND cs_per_minute IS NOT NULL
GROUP BY champion_name, position
