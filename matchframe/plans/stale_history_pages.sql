-- stale history pages: DuckDB statement of the job's result over the landed tables.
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
distinct_pages AS (SELECT DISTINCT puuid, start, fetched_at, match_ids FROM match_lists),
stale AS (
    SELECT d.*, p.fetched_at AS latest_at FROM distinct_pages d JOIN pages p USING (puuid, start)
    WHERE d.fetched_at < p.fetched_at AND d.match_ids <> p.match_ids
)
SELECT puuid, start, fetched_at, CAST(len(match_ids) AS INTEGER) AS n_ids,
       CAST((SELECT count(*) FROM (SELECT unnest(s.match_ids) AS id) x
             WHERE NOT EXISTS (SELECT 1 FROM match_lists m, unnest(m.match_ids) AS u(id2)
                               WHERE m.puuid = s.puuid AND m.fetched_at = s.latest_at AND u.id2 = x.id)) AS INTEGER) AS n_dropped
FROM stale s
