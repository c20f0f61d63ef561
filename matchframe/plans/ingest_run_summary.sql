-- ingest run summary: DuckDB statement of the job's result over the landed tables.
WITH latest AS (
    SELECT * FROM summoner_profiles
    QUALIFY row_number() OVER (PARTITION BY folder_name
                               ORDER BY fetched_at DESC, revisionDate DESC, name DESC, puuid DESC) = 1
),
resolved AS (
    SELECT r.request_id, r.summoner_name, l.puuid
    FROM ingest_requests r LEFT JOIN latest l ON l.folder_name = r.summoner_name
),
pages AS (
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
km_valid AS (
    SELECT *, replace(replace(replace(regexp_extract(file_path, '[^/]*$'), 'match_', ''), '_timeline', ''), '.json', '') AS match_id, CASE WHEN (length(file_path) - length(regexp_extract(file_path, '[^/]*$'))) > instr(file_path, '/') THEN substr(file_path, instr(file_path, '/') + 1, (length(file_path) - length(regexp_extract(file_path, '[^/]*$'))) - instr(file_path, '/') - 1) ELSE '' END AS folder
    FROM match_docs WHERE metadata IS NOT NULL AND info IS NOT NULL
),
km AS (
    SELECT * FROM km_valid
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY landed_at, file_path) = 1
),
has_tl AS (SELECT DISTINCT replace(replace(replace(regexp_extract(file_path, '[^/]*$'), 'match_', ''), '_timeline', ''), '.json', '') AS match_id FROM match_timelines WHERE metadata IS NOT NULL AND info IS NOT NULL),
cand AS (
    SELECT r.request_id, coalesce(q.num_matches, 5) AS n, coalesce(q.force, false) AS overwrite,
           h.list_pos, h.match_id
    FROM resolved r JOIN ingest_requests q USING (request_id)
    JOIN history h ON h.puuid = r.puuid
    JOIN km ON km.match_id = h.match_id AND km.info.gameMode = 'CLASSIC'
    WHERE r.puuid IS NOT NULL
),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY request_id ORDER BY list_pos) AS INTEGER) AS rank FROM cand),
selected AS (
    SELECT request_id, rank, list_pos, ranked.match_id, has_tl.match_id IS NOT NULL AS has_timeline, overwrite
    FROM ranked LEFT JOIN has_tl ON has_tl.match_id = ranked.match_id
    WHERE n < 0 OR rank <= n
),
nh AS (SELECT puuid, count(*) AS n FROM history GROUP BY puuid),
ns AS (SELECT request_id, count(*) AS n, count(*) FILTER (WHERE NOT has_timeline) AS nt FROM selected GROUP BY request_id)
SELECT q.request_id, q.requested_at, r.puuid IS NOT NULL AS resolved,
       CAST(coalesce(nh.n, 0) AS BIGINT) AS n_history, CAST(coalesce(ns.n, 0) AS BIGINT) AS n_selected,
       CAST(coalesce(ns.nt, 0) AS BIGINT) AS n_without_timeline
FROM ingest_requests q JOIN resolved r USING (request_id)
LEFT JOIN nh ON nh.puuid = r.puuid LEFT JOIN ns ON ns.request_id = q.request_id
