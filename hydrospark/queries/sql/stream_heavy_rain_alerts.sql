WITH timely AS (
    SELECT nomeestacao, reading_time, max(mm) AS mm
    FROM readings WHERE mm > 0 AND received_at <= reading_time + INTERVAL 2 HOUR GROUP BY ALL
),
windowed AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, reading_time) - to_minutes(unnest(range(0, 60, 10)))
               AS window_start
    FROM timely
)
SELECT nomeestacao, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       sum(mm)::DOUBLE AS rain_mm, count(*) AS readings
FROM windowed
GROUP BY nomeestacao, window_start
HAVING sum(mm) >= 20
