SELECT file_name, coalesce(fault, if(bool_or(accepted), 'ok', 'no_data')) AS status,
       count(*) FILTER (accepted) AS accepted_lines,
       count(*) FILTER (NOT accepted) AS rejected_lines,
       count(DISTINCT nomeestacao) FILTER (accepted) AS stations,
       min(reading_time) FILTER (accepted) AS first_time,
       max(reading_time) FILTER (accepted) AS last_time
FROM bulletin_files LEFT JOIN bulletin_lines USING (file_name)
GROUP BY file_name, fault
