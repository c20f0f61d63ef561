-- shared matches: DuckDB statement of the job's result over the landed tables.
WITH v AS (SELECT replace(replace(replace(regexp_extract(file_path, '[^/]*$'), 'match_', ''), '_timeline', ''), '.json', '') AS match_id, CASE WHEN (length(file_path) - length(regexp_extract(file_path, '[^/]*$'))) > instr(file_path, '/') THEN substr(file_path, instr(file_path, '/') + 1, (length(file_path) - length(regexp_extract(file_path, '[^/]*$'))) - instr(file_path, '/') - 1) ELSE '' END AS folder FROM match_docs WHERE metadata IS NOT NULL AND info IS NOT NULL)
SELECT match_id, CAST(count(DISTINCT folder) AS INTEGER) AS n_folders, list_sort(list(DISTINCT folder)) AS folders,
       count(*) AS n_rows
FROM v GROUP BY match_id HAVING count(DISTINCT folder) >= 2
