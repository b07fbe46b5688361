SELECT nomeestacao, data + 1 AS gap_start,
       lead(data) OVER (PARTITION BY nomeestacao ORDER BY data) - 1 AS gap_end,
       (gap_end - data)::INT AS gap_days
FROM (SELECT DISTINCT nomeestacao, data FROM readings)
QUALIFY gap_days > 0
