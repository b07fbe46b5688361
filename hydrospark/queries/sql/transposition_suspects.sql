WITH compared AS (
    SELECT site_id, data_coleta, salinidade, tds,
           median(salinidade) OVER (PARTITION BY site_id) AS median_salinidade,
           median(tds) OVER (PARTITION BY site_id) AS median_tds,
           reported
    FROM corrected
)
SELECT *
FROM compared
WHERE median_salinidade IS NOT NULL AND median_tds IS NOT NULL
  AND coalesce(salinidade, tds) IS NOT NULL
  AND (salinidade IS NULL
       OR round(abs(salinidade - median_tds), 6) < round(abs(salinidade - median_salinidade), 6))
  AND (tds IS NULL OR round(abs(tds - median_salinidade), 6) < round(abs(tds - median_tds), 6))
