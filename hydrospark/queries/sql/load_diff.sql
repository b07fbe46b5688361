WITH steps AS (
    SELECT load_id, lag(load_id) OVER (ORDER BY load_id) AS previous
    FROM (SELECT DISTINCT load_id FROM loads)
    QUALIFY previous IS NOT NULL
),
lines AS (
    SELECT DISTINCT load_id, site_id, data_coleta,
           [*COLUMNS(* EXCLUDE (load_id, site_id, data_coleta))] AS cells
    FROM loads
),
visits AS (
    SELECT steps.load_id, site_id, data_coleta,
           list(cells ORDER BY cells) FILTER (lines.load_id = previous) AS earlier,
           list(cells ORDER BY cells) FILTER (lines.load_id = steps.load_id) AS later
    FROM steps JOIN lines ON lines.load_id IN (steps.load_id, previous)
    GROUP BY ALL
),
changes AS (
    SELECT *, CASE
                  WHEN earlier IS NULL THEN 'added'
                  WHEN later IS NULL THEN 'removed'
                  WHEN len(earlier) > 1 OR len(later) > 1 THEN 'ambiguous'
                  ELSE 'changed'
              END AS change
    FROM visits WHERE earlier IS DISTINCT FROM later
),
cells AS (
    SELECT load_id, site_id, data_coleta, change,
           unnest([
               'nomeestacao', 'condicao_tempo', 'cor', 'turbidez_qualitativa', 'temperatura_agua_c',
               'temperatura_ar_c', 'od', 'ph_kit', 'ph_sonda', 'amonia', 'nitrato', 'nitrito',
               'ortofosfato', 'turbidez', 'condutividade', 'salinidade', 'tds'
           ]) AS field,
           unnest(earlier[1]) AS old_value, unnest(later[1]) AS new_value
    FROM changes WHERE change = 'changed'
)
SELECT * FROM cells WHERE old_value IS DISTINCT FROM new_value
UNION ALL BY NAME
SELECT load_id, site_id, data_coleta, change FROM changes WHERE change <> 'changed'
