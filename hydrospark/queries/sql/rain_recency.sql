SELECT site_id, data_coleta, dias_desde_ultima_chuva,
       CASE
           WHEN dias_desde_ultima_chuva = 0 THEN 'same_day'
           WHEN dias_desde_ultima_chuva <= 5 THEN 'recent'
           WHEN dias_desde_ultima_chuva > 5 THEN 'dry'
           ELSE 'unknown'
       END AS recency
FROM fact
