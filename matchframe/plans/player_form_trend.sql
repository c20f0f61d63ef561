-- player form trend: DuckDB statement of the job's result over the landed tables.
WITH km_valid AS (
    SELECT *, replace(replace(replace(regexp_extract(file_path, '[^/]*$'), 'match_', ''), '_timeline', ''), '.json', '') AS match_id
    FROM match_docs WHERE metadata IS NOT NULL AND info IS NOT NULL
),
km AS (
    SELECT * FROM km_valid
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY landed_at, file_path) = 1
),
fp AS (
    SELECT match_id, CAST(i AS INTEGER) AS participant_id, metadata.participants[i] AS puuid,
           info.gameMode AS game_mode, info.gameDuration AS duration_s,
           p.totalMinionsKilled AS lane_cs, p.neutralMinionsKilled AS neutral_cs,
           epoch_ms(info.gameCreation) AS game_start
    FROM (SELECT match_id, metadata, info, unnest(info.participants) AS p,
                 generate_subscripts(info.participants, 1) AS i FROM km)
),
rates AS (
    SELECT *, CASE WHEN duration_s = 0 THEN NULL
            ELSE CAST(lane_cs + neutral_cs AS DOUBLE) / (CAST(duration_s AS DOUBLE) / 60) END AS cs_per_minute FROM fp
),
games AS (
    SELECT puuid, match_id, participant_id, game_start, cs_per_minute FROM rates
    WHERE game_mode = 'CLASSIC' AND puuid IS NOT NULL AND cs_per_minute IS NOT NULL
),
trend AS (
    SELECT *,
           row_number() OVER w AS game_index,
           CAST(count(cs_per_minute) OVER (w ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS INTEGER) AS prev_games,
           avg(cs_per_minute) OVER (w ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS prev_avg_cs_per_minute
    FROM games
    WINDOW w AS (PARTITION BY puuid ORDER BY game_start NULLS FIRST, match_id, participant_id)
)
SELECT puuid, match_id, participant_id, game_start, game_index, cs_per_minute, prev_games,
       prev_avg_cs_per_minute, cs_per_minute - prev_avg_cs_per_minute AS form_delta
FROM trend
