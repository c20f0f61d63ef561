-- play sessions: DuckDB statement of the job's result over the landed tables.
WITH km AS (
    SELECT *, replace(replace(replace(regexp_extract(file_path, '[^/]*$'), 'match_', ''), '_timeline', ''), '.json', '') AS match_id
    FROM match_docs WHERE metadata IS NOT NULL AND info IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY landed_at, file_path) = 1
),
fp AS (
    SELECT match_id, i AS participant_id, metadata.participants[i] AS puuid, info.gameMode AS game_mode,
           info.gameDuration AS duration_s, epoch_ms(info.gameCreation) AS game_start, p.win AS win,
           p.totalMinionsKilled + p.neutralMinionsKilled AS cs
    FROM (SELECT match_id, metadata, info, unnest(info.participants) AS p,
                 generate_subscripts(info.participants, 1) AS i FROM km)
),
games AS (
    SELECT *, game_start + to_seconds(greatest(coalesce(duration_s, 0), 0)) AS game_end,
           CASE WHEN game_mode = 'CLASSIC' AND duration_s <> 0 THEN CAST(cs AS DOUBLE) / (CAST(duration_s AS DOUBLE) / 60) END AS rate
    FROM fp WHERE puuid IS NOT NULL AND game_start IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id, puuid ORDER BY participant_id) = 1
),
starts AS (SELECT puuid, game_start, max(game_end) AS latest FROM games GROUP BY ALL),
breaks AS (
    SELECT puuid, game_start, max(latest) OVER (PARTITION BY puuid ORDER BY game_start
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_end
    FROM starts
),
sittings AS (
    SELECT puuid, game_start, max(CASE WHEN last_end IS NULL OR game_start > last_end + INTERVAL 60 MINUTE THEN game_start END)
           OVER (PARTITION BY puuid ORDER BY game_start) AS session_start
    FROM breaks
)
SELECT puuid, session_start, max(game_end) AS session_end, count(*) AS n_games, count(*) FILTER (WHERE win) AS n_wins,
       first(rate ORDER BY game_start, match_id) FILTER (WHERE rate IS NOT NULL) AS first_cs_per_minute,
       last(rate ORDER BY game_start, match_id) FILTER (WHERE rate IS NOT NULL) AS last_cs_per_minute
FROM games JOIN sittings USING (puuid, game_start)
GROUP BY puuid, session_start
