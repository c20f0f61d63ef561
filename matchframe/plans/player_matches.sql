-- player matches: DuckDB statement of the job's result over the landed tables.
WITH pages AS (
    SELECT * FROM match_lists
    QUALIFY row_number() OVER (PARTITION BY puuid, start ORDER BY fetched_at DESC, match_ids DESC) = 1
),
entries AS (
    SELECT puuid, start, fetched_at, CAST(start + i - 1 AS INTEGER) AS list_pos, id AS match_id
    FROM (SELECT puuid, start, fetched_at, unnest(match_ids) AS id, generate_subscripts(match_ids, 1) AS i FROM pages)
),
history AS (
    SELECT puuid, list_pos, match_id FROM entries
    QUALIFY row_number() OVER (PARTITION BY puuid, list_pos ORDER BY fetched_at DESC, start DESC) = 1
),
kt_valid AS (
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
),
hm AS (SELECT DISTINCT replace(replace(replace(regexp_extract(file_path, '[^/]*$'), 'match_', ''), '_timeline', ''), '.json', '') AS match_id FROM match_docs WHERE metadata IS NOT NULL AND info IS NOT NULL),
ht AS (SELECT DISTINCT replace(replace(replace(regexp_extract(file_path, '[^/]*$'), 'match_', ''), '_timeline', ''), '.json', '') AS match_id FROM match_timelines WHERE metadata IS NOT NULL AND info IS NOT NULL)
SELECT h.puuid, h.list_pos, h.match_id, hm.match_id IS NOT NULL AS has_match, ht.match_id IS NOT NULL AS has_timeline,
       l.participant_id
FROM history h LEFT JOIN hm ON hm.match_id = h.match_id LEFT JOIN ht ON ht.match_id = h.match_id
LEFT JOIN located l ON l.puuid = h.puuid AND l.match_id = h.match_id
