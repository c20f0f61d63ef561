-- team fights: DuckDB statement of the job's result over the landed tables.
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
km_valid AS (
    SELECT *, replace(replace(replace(regexp_extract(file_path, '[^/]*$'), 'match_', ''), '_timeline', ''), '.json', '') AS match_id, CASE WHEN (length(file_path) - length(regexp_extract(file_path, '[^/]*$'))) > instr(file_path, '/') THEN substr(file_path, instr(file_path, '/') + 1, (length(file_path) - length(regexp_extract(file_path, '[^/]*$'))) - instr(file_path, '/') - 1) ELSE '' END AS folder
    FROM match_docs WHERE metadata IS NOT NULL AND info IS NOT NULL
),
km AS (
    SELECT * FROM km_valid
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY landed_at, file_path) = 1
),
kills AS (
    SELECT match_id, row_number() OVER (PARTITION BY match_id ORDER BY e.timestamp) AS n, e
    FROM (SELECT match_id, unnest(fr.events) AS e FROM fr_rows)
    WHERE e.type = 'CHAMPION_KILL' AND e.timestamp IS NOT NULL AND match_id IN (SELECT match_id FROM km)
),
starts AS (
    SELECT k.match_id, k.n FROM kills k LEFT JOIN kills b ON b.match_id = k.match_id AND b.n = k.n - 1
    WHERE b.n IS NULL OR k.e.timestamp - b.e.timestamp > 15000
),
placed AS (SELECT k.match_id, s.n AS fight, k.n, k.e FROM kills k ASOF JOIN starts s ON s.match_id = k.match_id AND k.n >= s.n),
present AS (
    SELECT match_id, fight, count(DISTINCT id) AS n_players
    FROM (SELECT match_id, fight, unnest(list_concat([e.killerId, e.victimId], e.assistingParticipantIds)) AS id FROM placed)
    WHERE id <> 0 GROUP BY ALL
),
fights AS (
    SELECT p.match_id, fight, min(e.timestamp) AS start_ms, max(e.timestamp) AS end_ms, count(*) AS n_kills,
           count(*) FILTER (WHERE km.info.participants[e.victimId].teamId = 100) AS deaths_100,
           count(*) FILTER (WHERE km.info.participants[e.victimId].teamId = 200) AS deaths_200
    FROM placed p JOIN km ON km.match_id = p.match_id GROUP BY p.match_id, fight
)
SELECT match_id, start_ms, end_ms, n_kills, coalesce(n_players, 0) AS n_players, deaths_100, deaths_200,
       CASE WHEN deaths_100 < deaths_200 THEN 100 WHEN deaths_100 > deaths_200 THEN 200 END AS winner
FROM fights LEFT JOIN present USING (match_id, fight) WHERE n_kills >= 3
