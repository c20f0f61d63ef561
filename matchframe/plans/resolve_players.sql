-- resolve players: DuckDB statement of the job's result over the landed tables.
WITH latest AS (
    SELECT * FROM summoner_profiles
    QUALIFY row_number() OVER (PARTITION BY folder_name
                               ORDER BY fetched_at DESC, revisionDate DESC, name DESC, puuid DESC) = 1
),
resolved AS (
    SELECT r.request_id, r.summoner_name, l.puuid
    FROM ingest_requests r LEFT JOIN latest l ON l.folder_name = r.summoner_name
)
SELECT * FROM resolved
