-- champion minute profile: DuckDB statement of the job's result over the landed tables.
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
role_k AS (SELECT s.match_id, s.participant_id, s.frame_idx, count(*) AS n FROM snaps s JOIN kills k
           ON k.match_id = s.match_id AND k.frame_idx = s.frame_idx AND k.e.killerId = s.participant_id GROUP BY ALL),
role_d AS (SELECT s.match_id, s.participant_id, s.frame_idx, count(*) AS n FROM snaps s JOIN kills k
           ON k.match_id = s.match_id AND k.frame_idx = s.frame_idx AND k.e.victimId = s.participant_id GROUP BY ALL),
role_a AS (SELECT s.match_id, s.participant_id, s.frame_idx, count(*) AS n FROM snaps s JOIN kills k
           ON k.match_id = s.match_id AND k.frame_idx = s.frame_idx
           AND coalesce(list_contains(k.e.assistingParticipantIds, s.participant_id), false) GROUP BY ALL),
dealt AS (SELECT k.match_id, k.frame_idx, k.e.killerId AS killer, k.e.assistingParticipantIds AS assists,
                 unnest(k.e.victimDamageDealt) AS d FROM kills k),
dmg_done AS (SELECT s.match_id, s.participant_id, s.frame_idx, sum(coalesce(d.magicDamage, 0) + coalesce(d.physicalDamage, 0) + coalesce(d.trueDamage, 0)) AS n FROM snaps s JOIN dealt x
             ON x.match_id = s.match_id AND x.frame_idx = s.frame_idx AND x.d.participantId = s.participant_id
             AND (x.killer = s.participant_id OR coalesce(list_contains(x.assists, s.participant_id), false))
             GROUP BY ALL),
received AS (SELECT k.match_id, k.frame_idx, k.e.victimId AS victim, unnest(k.e.victimDamageReceived) AS d FROM kills k),
dmg_recv AS (SELECT s.match_id, s.participant_id, s.frame_idx, sum(coalesce(d.magicDamage, 0) + coalesce(d.physicalDamage, 0) + coalesce(d.trueDamage, 0)) AS n FROM snaps s JOIN received x
             ON x.match_id = s.match_id AND x.frame_idx = s.frame_idx AND x.victim = s.participant_id GROUP BY ALL),
combat AS (
    SELECT s.match_id, s.participant_id, s.frame_idx, s.cs, s.gold,
           CAST(coalesce(k.n, 0) AS BIGINT) AS kills, CAST(coalesce(d.n, 0) AS BIGINT) AS deaths,
           CAST(coalesce(a.n, 0) AS BIGINT) AS assists, CAST(coalesce(dd.n, 0) AS BIGINT) AS damage_done,
           CAST(coalesce(dr.n, 0) AS BIGINT) AS damage_received
    FROM snaps s
    LEFT JOIN role_k k USING (match_id, participant_id, frame_idx)
    LEFT JOIN role_d d USING (match_id, participant_id, frame_idx)
    LEFT JOIN role_a a USING (match_id, participant_id, frame_idx)
    LEFT JOIN dmg_done dd USING (match_id, participant_id, frame_idx)
    LEFT JOIN dmg_recv dr USING (match_id, participant_id, frame_idx)
),
series AS (
    SELECT match_id, participant_id, frame_idx, cs, gold,
           CAST(sum(kills) OVER w AS BIGINT) AS kills, CAST(sum(assists) OVER w AS BIGINT) AS assists,
           CAST(sum(deaths) OVER w AS BIGINT) AS deaths, CAST(sum(damage_done) OVER w AS BIGINT) AS damage_done,
           CAST(sum(damage_received) OVER w AS BIGINT) AS damage_received
    FROM combat
    WINDOW w AS (PARTITION BY match_id, participant_id ORDER BY frame_idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
iv_all AS (
    SELECT match_id, participant_id, frame_idx AS minute, lead(frame_idx) OVER w AS nxt,
           cs AS cs_start, lead(cs) OVER w - cs AS cs_diff,
           gold AS gold_start, lead(gold) OVER w - gold AS gold_diff,
           kills AS kills_start, lead(kills) OVER w - kills AS kills_diff,
           assists AS assists_start, lead(assists) OVER w - assists AS assists_diff,
           deaths AS deaths_start, lead(deaths) OVER w - deaths AS deaths_diff,
           damage_done AS damage_done_start, lead(damage_done) OVER w - damage_done AS damage_done_diff,
           damage_received AS damage_received_start, lead(damage_received) OVER w - damage_received AS damage_received_diff
    FROM series
    WINDOW w AS (PARTITION BY match_id, participant_id ORDER BY frame_idx)
),
intervals AS (SELECT * EXCLUDE (nxt) FROM iv_all WHERE nxt IS NOT NULL),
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
           info.gameId AS game_id, info.gameMode AS game_mode, info.gameDuration AS duration_s,
           p.championName AS champion_name, p.individualPosition AS position, p.challenges.kda AS kda,
           p.totalMinionsKilled AS lane_cs, p.neutralMinionsKilled AS neutral_cs,
           epoch_ms(info.gameCreation) AS game_start
    FROM (SELECT match_id, metadata, info, unnest(info.participants) AS p,
                 generate_subscripts(info.participants, 1) AS i FROM km)
)
SELECT fp.champion_name, i.minute, count(*) AS n, avg(i.cs_diff) AS mean_cs_diff, avg(i.gold_diff) AS mean_gold_diff,
       avg(CASE WHEN i.cs_diff < 7 OR i.deaths_diff > 2 THEN 1.0 ELSE 0.0 END) AS weak_share
FROM intervals i JOIN fp ON fp.match_id = i.match_id AND fp.participant_id = i.participant_id
WHERE fp.game_mode = 'CLASSIC'
GROUP BY fp.champion_name, i.minute
