-- match history: DuckDB statement of the job's result over the landed tables.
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
)
SELECT * FROM history
