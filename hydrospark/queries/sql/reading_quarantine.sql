SELECT nomeestacao, datahora, valormedida, source_file, received_at,
       CASE
           WHEN nomeestacao IS NULL THEN 'no_station'
           WHEN reading_time IS NULL THEN 'bad_time'
           WHEN valormedida IS NOT NULL AND mm IS NULL THEN 'bad_value'
           WHEN mm < 0 THEN 'negative_value'
       END AS reason
FROM gauge_lines
WHERE reason IS NOT NULL
