WITH decided AS (
    SELECT *, CASE
                  WHEN numero_leituras >= 5 THEN 'gauge'
                  WHEN condicao_tempo IN ('seco', 'chuvoso') THEN 'field'
                  ELSE 'none'
              END AS decided_by
    FROM fact
)
SELECT site_id, data_coleta, choveu,
       CASE decided_by WHEN 'gauge' THEN choveu WHEN 'field' THEN condicao_tempo = 'chuvoso' END
           AS rained,
       decided_by,
       CASE
           WHEN rained OR dias_desde_ultima_chuva = 0 THEN 'same_day'
           WHEN dias_desde_ultima_chuva <= 5 THEN 'recent'
           WHEN dias_desde_ultima_chuva > 5 THEN 'dry'
           ELSE 'unknown'
       END AS recency
FROM decided
