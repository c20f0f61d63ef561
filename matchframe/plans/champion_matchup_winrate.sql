-- champion matchup win rate: DuckDB statement of the job's result over the landed tables.
WITH km_valid AS (
    SELECT *, replace(replace(replace(regexp_extract(file_path, '[^/]*$'), 'match_', ''), '_timeline', ''), '.json', '') AS match_id
    FROM match_docs WHERE metadata IS NOT NULL AND info IS NOT NULL
),
km AS (
    SELECT * FROM km_valid
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY landed_at, file_path) = 1
),
fp AS (
    SELECT match_id, CAST(i AS INTEGER) AS participant_id, info.gameMode AS game_mode,
           p.individualPosition AS position, p.teamId AS team_id, p.championName AS champion_name, p.win AS win
    FROM (SELECT match_id, info, unnest(info.participants) AS p, generate_subscripts(info.participants, 1) AS i FROM km)
),
lanes AS (
    SELECT match_id, position,
           count(*) FILTER (WHERE team_id = 100) AS n_blue, count(*) FILTER (WHERE team_id = 200) AS n_red,
           max(champion_name) FILTER (WHERE team_id = 100) AS blue_champion,
           max(champion_name) FILTER (WHERE team_id = 200) AS red_champion,
           bool_or(win) FILTER (WHERE team_id = 100) AS blue_win,
           bool_or(win) FILTER (WHERE team_id = 200) AS red_win
    FROM fp WHERE game_mode = 'CLASSIC' AND position IN ('TOP', 'JUNGLE', 'MIDDLE', 'BOTTOM', 'UTILITY')
    GROUP BY match_id, position
),
sides AS (
    SELECT position, blue_champion AS champion, red_champion AS opponent, blue_win AS win FROM lanes WHERE n_blue = 1 AND n_red = 1
    UNION ALL
    SELECT position, red_champion AS champion, blue_champion AS opponent, red_win AS win FROM lanes WHERE n_blue = 1 AND n_red = 1
)
SELECT position, champion, opponent, count(*) AS games, count(*) FILTER (WHERE win) AS wins,
       CAST(count(*) FILTER (WHERE win) AS DOUBLE) / count(*) AS win_share
FROM sides GROUP BY position, champion, opponent
