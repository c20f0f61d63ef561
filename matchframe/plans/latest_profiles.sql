-- latest profiles: DuckDB statement of the job's result over the landed tables.
WITH latest AS (
    SELECT * FROM summoner_profiles
    QUALIFY row_number() OVER (PARTITION BY folder_name
                               ORDER BY fetched_at DESC, revisionDate DESC, name DESC, puuid DESC) = 1
),
n AS (SELECT folder_name, count(DISTINCT fetched_at) AS n_fetches FROM summoner_profiles GROUP BY folder_name)
SELECT l.folder_name AS player_name, l.puuid, l.name, l.summonerLevel AS summoner_level,
       epoch_ms(l.revisionDate) AS revision_date, n.n_fetches, l.name <> l.folder_name AS renamed
FROM latest l JOIN n USING (folder_name)
