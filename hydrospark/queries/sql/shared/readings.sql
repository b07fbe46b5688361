-- Lines with a station and a readable time.
SELECT *, reading_time::DATE AS data
FROM gauge_lines
WHERE nomeestacao IS NOT NULL AND reading_time IS NOT NULL
