-- pace report: DuckDB statement of the job's result over the landed tables.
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
z AS (
    SELECT *, CASE WHEN stddev_pop(cs) OVER w <> 0
                   THEN (cs - avg(cs) OVER w) / stddev_pop(cs) OVER w END AS z
    FROM snaps WINDOW w AS (PARTITION BY match_id, participant_id)
),
pace AS (
    SELECT match_id, participant_id, frame_idx, cs, z, coalesce(abs(z) < 0.2, false) AS flagged,
           CAST(7 AS DOUBLE) * frame_idx AS curve_7, CAST(9 AS DOUBLE) * frame_idx AS curve_9,
           CAST(10 AS DOUBLE) * frame_idx AS curve_10, CAST(12.6 AS DOUBLE) * frame_idx AS curve_12_6,
           CASE WHEN frame_idx = 0 THEN NULL
                WHEN CAST(cs AS DOUBLE) / frame_idx < 7 THEN 'BAD'
                WHEN CAST(cs AS DOUBLE) / frame_idx < 9 THEN 'OKAY'
                WHEN CAST(cs AS DOUBLE) / frame_idx < 10 THEN 'GOOD'
                WHEN CAST(cs AS DOUBLE) / frame_idx >= 10 THEN 'EXCELLENT' END AS pace
    FROM z
)
SELECT * FROM pace
