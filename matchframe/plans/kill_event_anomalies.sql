-- kill event anomalies: DuckDB statement of the job's result over the landed tables.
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
k AS (SELECT k.*, coalesce(len(kt.metadata.participants), 0) AS rs FROM kills k JOIN kt USING (match_id))
SELECT match_id, count(*) AS n_kills,
       count(*) FILTER (WHERE e.killerId IS NULL OR e.killerId = 0) AS n_no_killer,
       count(*) FILTER (WHERE len(list_distinct(coalesce(e.assistingParticipantIds, []))) < len(coalesce(e.assistingParticipantIds, []))) AS n_repeated_assist,
       count(*) FILTER (WHERE e.victimDamageDealt IS NULL OR e.victimDamageReceived IS NULL) AS n_no_damage,
       count(*) FILTER (WHERE (e.killerId IS NOT NULL AND e.killerId <> 0 AND (e.killerId < 1 OR e.killerId > rs))
                          OR (e.victimId IS NOT NULL AND (e.victimId < 1 OR e.victimId > rs))
                          OR len(list_filter(coalesce(e.assistingParticipantIds, []), lambda a: a IS NOT NULL AND (a < 1 OR a > rs))) > 0)
           AS n_unknown_ids
FROM k GROUP BY match_id
