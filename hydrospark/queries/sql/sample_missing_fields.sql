WITH flags AS (
    SELECT site_id, data_coleta,
           COLUMNS(* EXCLUDE (site_id, nomeestacao, data_coleta, unreadable_cells)) IS NULL
    FROM samples
),
listed AS (
    SELECT site_id, data_coleta, list_where(
        [
            'condicao_tempo', 'cor', 'turbidez_qualitativa', 'temperatura_agua_c',
            'temperatura_ar_c', 'od', 'ph_kit', 'ph_sonda', 'amonia', 'nitrato', 'nitrito',
            'ortofosfato', 'turbidez', 'condutividade', 'salinidade', 'tds'
        ],
        [*COLUMNS(* EXCLUDE (site_id, data_coleta))]
    ) AS absent
    FROM flags
)
SELECT site_id, data_coleta, len(absent)::INT AS missing_count,
       coalesce(array_to_string(absent, ','), '') AS missing_fields
FROM listed
