-- premade groups: DuckDB statement of the job's result over the landed tables.
WITH RECURSIVE km AS (
    SELECT *, replace(replace(replace(regexp_extract(file_path, '[^/]*$'), 'match_', ''), '_timeline', ''), '.json', '') AS match_id
    FROM match_docs WHERE metadata IS NOT NULL AND info IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY landed_at, file_path) = 1
),
fp AS (
    SELECT DISTINCT match_id, metadata.participants[i] AS puuid, p.teamId AS team_id
    FROM (SELECT match_id, metadata, info, unnest(info.participants) AS p,
                 generate_subscripts(info.participants, 1) AS i FROM km)
),
partners AS (
    SELECT x.puuid AS a, y.puuid AS b
    FROM fp x JOIN fp y ON x.match_id = y.match_id AND x.team_id = y.team_id AND x.puuid <> y.puuid
    GROUP BY x.puuid, y.puuid HAVING count(DISTINCT x.match_id) >= 3
),
reached AS (
    SELECT a, b FROM partners
    UNION
    SELECT r.a, p.b FROM reached r JOIN partners p ON r.b = p.a
),
members AS (SELECT a AS puuid, least(a, min(b)) AS group_id FROM reached GROUP BY a)
SELECT puuid, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       (SELECT count(*) FROM partners WHERE a = members.puuid) AS n_partners
FROM members
