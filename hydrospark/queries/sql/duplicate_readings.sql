SELECT nomeestacao, reading_time, count(*) AS copies, count(DISTINCT source_file) AS files,
       count(DISTINCT mm) AS distinct_values, min(mm)::DOUBLE AS min_mm, max(mm)::DOUBLE AS max_mm
FROM readings
GROUP BY ALL
HAVING count(*) > 1
