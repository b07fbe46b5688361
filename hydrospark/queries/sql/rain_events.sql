WITH marked AS (
    SELECT *,
           coalesce(reading_time >= lag(reading_time) OVER series + INTERVAL 6 HOUR, true) AS opens
    FROM wet_readings
    WINDOW series AS (PARTITION BY nomeestacao ORDER BY reading_time)
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY nomeestacao ORDER BY reading_time) AS event
    FROM marked
)
SELECT nomeestacao, min(reading_time) AS started_at, max(reading_time) AS ended_at,
       count(*) AS readings, sum(mm)::DOUBLE AS total_mm, max(mm)::DOUBLE AS peak_mm
FROM numbered
GROUP BY nomeestacao, event
