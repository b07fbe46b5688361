WITH cases AS (
    SELECT precipitacao_mm, EXISTS (
        SELECT 1 FROM supply_closures AS c
        WHERE c.site_id = s.site_id AND closed_at::DATE BETWEEN data AND data + 1
    ) AS event
    FROM sampling_sites AS s JOIN daily ON nomeestacao = public_gauge
    WHERE data IS NOT NULL AND precipitacao_mm IS NOT NULL
)
SELECT threshold_mm,
       count(*) FILTER (precipitacao_mm >= threshold_mm AND event) AS hits,
       count(*) FILTER (precipitacao_mm >= threshold_mm AND NOT event) AS false_alarms,
       count(*) FILTER (precipitacao_mm < threshold_mm AND event) AS misses,
       count(*) FILTER (precipitacao_mm < threshold_mm AND NOT event) AS quiet,
       hits / nullif(hits + misses, 0) AS hit_rate,
       false_alarms / nullif(hits + false_alarms, 0) AS false_alarm_ratio
FROM (VALUES (5), (10), (20), (30), (50)) AS thresholds (threshold_mm)
LEFT JOIN cases ON true
GROUP BY threshold_mm
