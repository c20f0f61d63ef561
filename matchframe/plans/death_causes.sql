-- death causes: DuckDB statement of the job's result over the landed tables.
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
fp AS (
    SELECT match_id, CAST(i AS INTEGER) AS participant_id, metadata.participants[i] AS puuid,
           info.gameMode AS game_mode, p.championName AS champion_name
    FROM (SELECT match_id, metadata, info, unnest(info.participants) AS p,
                 generate_subscripts(info.participants, 1) AS i FROM km)
),
events AS (
    SELECT match_id, frame_idx, j AS event_idx, e
    FROM (SELECT match_id, frame_idx, unnest(fr.events) AS e, generate_subscripts(fr.events, 1) AS j FROM fr_rows)
),
entries AS (
    SELECT match_id, frame_idx, event_idx, e.victimId AS victim_id, unnest(e.victimDamageReceived) AS d
    FROM events WHERE e.type = 'CHAMPION_KILL'
),
sources AS (
    SELECT v.puuid, CASE WHEN c.participant_id IS NOT NULL THEN 'champion' ELSE 'other' END AS source_kind,
           CASE WHEN c.participant_id IS NOT NULL THEN c.champion_name WHEN d.participantId = 0 THEN d.name END AS source,
           (n.match_id, frame_idx, event_idx) AS death,
           coalesce(d.magicDamage, 0) + coalesce(d.physicalDamage, 0) + coalesce(d.trueDamage, 0) AS damage
    FROM entries n
    JOIN fp v ON v.match_id = n.match_id AND v.participant_id = n.victim_id
    LEFT JOIN fp c ON c.match_id = n.match_id AND c.participant_id = d.participantId
    WHERE v.game_mode = 'CLASSIC' AND v.puuid IS NOT NULL
),
causes AS (
    SELECT puuid, source_kind, source, count(DISTINCT death) AS n_deaths, CAST(sum(damage) AS BIGINT) AS damage
    FROM sources GROUP BY ALL
)
SELECT *, damage / nullif(sum(damage) OVER (PARTITION BY puuid), 0) AS damage_share FROM causes
