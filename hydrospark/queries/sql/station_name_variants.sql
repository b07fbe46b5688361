WITH uses AS (
    SELECT nomeestacao, count(source_file) AS readings, count(site_id) AS samples
    FROM (SELECT * FROM gauge_lines UNION ALL BY NAME SELECT * FROM sheets)
    WHERE nomeestacao IS NOT NULL AND nomeestacao NOT IN (SELECT nomeestacao FROM gauges)
    GROUP BY ALL
)
SELECT uses.*, if(count(gauges.nomeestacao) = 1, min(gauges.nomeestacao), NULL) AS registered_name
FROM uses
LEFT JOIN gauges
    ON strip_accents(lower(trim(regexp_replace(uses.nomeestacao, '\s+', ' ', 'g'))))
     = strip_accents(lower(trim(regexp_replace(gauges.nomeestacao, '\s+', ' ', 'g'))))
GROUP BY uses.nomeestacao, uses.readings, uses.samples
