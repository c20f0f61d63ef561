-- flatten damage: DuckDB statement of the job's result over the landed tables.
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
snaps AS (
    SELECT match_id, frame_idx, TRY_CAST(en.key AS INTEGER) AS participant_id,
           en.value.minionsKilled AS cs, en.value.totalGold AS gold
    FROM (SELECT match_id, frame_idx, unnest(map_entries(fr.participantFrames)) AS en FROM fr_rows)
    WHERE TRY_CAST(en.key AS INTEGER) IS NOT NULL
),
events AS (
    SELECT match_id, frame_idx, CAST(j - 1 AS INTEGER) AS event_idx, e
    FROM (SELECT match_id, frame_idx, unnest(fr.events) AS e, generate_subscripts(fr.events, 1) AS j FROM fr_rows)
),
kills AS (SELECT * FROM events WHERE e.type = 'CHAMPION_KILL'),
dealt AS (SELECT match_id, frame_idx, event_idx, unnest(e.victimDamageDealt) AS d,
                 generate_subscripts(e.victimDamageDealt, 1) AS j FROM kills),
recv AS (SELECT match_id, frame_idx, event_idx, unnest(e.victimDamageReceived) AS d,
                generate_subscripts(e.victimDamageReceived, 1) AS j FROM kills)
SELECT match_id, frame_idx, event_idx, 'dealt' AS side, CAST(j - 1 AS INTEGER) AS entry_idx,
       d.participantId AS participant_id, coalesce(d.magicDamage, 0) + coalesce(d.physicalDamage, 0) + coalesce(d.trueDamage, 0) AS damage FROM dealt
UNION ALL
SELECT match_id, frame_idx, event_idx, 'received' AS side, CAST(j - 1 AS INTEGER) AS entry_idx,
       d.participantId AS participant_id, coalesce(d.magicDamage, 0) + coalesce(d.physicalDamage, 0) + coalesce(d.trueDamage, 0) AS damage FROM recv
