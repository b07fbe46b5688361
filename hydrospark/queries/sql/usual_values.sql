WITH cells AS (
    SELECT site_id, field, usual_label
    FROM samples UNPIVOT (usual_label FOR field IN (condicao_tempo, cor, turbidez_qualitativa))
    UNION ALL BY NAME
    SELECT site_id, parameter AS field, value AS usual_number
    FROM measurements WHERE value IS NOT NULL
)
SELECT *, occurrences / sum(occurrences) OVER (PARTITION BY site_id, field) AS share
FROM (SELECT *, count(*) AS occurrences FROM cells GROUP BY ALL)
QUALIFY row_number() OVER (
    PARTITION BY site_id, field ORDER BY occurrences DESC, usual_label, usual_number
) = 1
