-- roster mismatch: DuckDB statement of the job's result over the landed tables.
WITH km_valid AS (
    SELECT *, replace(replace(replace(regexp_extract(file_path, '[^/]*$'), 'match_', ''), '_timeline', ''), '.json', '') AS match_id, CASE WHEN (length(file_path) - length(regexp_extract(file_path, '[^/]*$'))) > instr(file_path, '/') THEN substr(file_path, instr(file_path, '/') + 1, (length(file_path) - length(regexp_extract(file_path, '[^/]*$'))) - instr(file_path, '/') - 1) ELSE '' END AS folder
    FROM match_docs WHERE metadata IS NOT NULL AND info IS NOT NULL
),
km AS (
    SELECT * FROM km_valid
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY landed_at, file_path) = 1
),
kt_valid AS (
    SELECT *, replace(replace(replace(regexp_extract(file_path, '[^/]*$'), 'match_', ''), '_timeline', ''), '.json', '') AS match_id, CASE WHEN (length(file_path) - length(regexp_extract(file_path, '[^/]*$'))) > instr(file_path, '/') THEN substr(file_path, instr(file_path, '/') + 1, (length(file_path) - length(regexp_extract(file_path, '[^/]*$'))) - instr(file_path, '/') - 1) ELSE '' END AS folder
    FROM match_timelines WHERE metadata IS NOT NULL AND info IS NOT NULL
),
kt AS (
    SELECT * FROM kt_valid
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY landed_at, file_path) = 1
)
SELECT km.match_id,
       coalesce(km.metadata.participants = kt.metadata.participants, false) AS same_roster,
       coalesce(len(km.info.participants), 0) = coalesce(len(kt.metadata.participants), 0) AS same_size,
       CAST(coalesce(len(km.info.participants), 0) AS INTEGER) AS match_size,
       CAST(coalesce(len(kt.metadata.participants), 0) AS INTEGER) AS timeline_size
FROM km JOIN kt ON kt.match_id = km.match_id
