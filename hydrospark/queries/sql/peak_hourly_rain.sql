WITH hours AS (
    SELECT *, sum(mm) OVER (
               PARTITION BY nomeestacao ORDER BY epoch_us(reading_time)
               RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW
           ) AS depth
    FROM wet_readings
)
SELECT nomeestacao, reading_time::DATE AS data, max(depth)::DOUBLE AS peak_hour_mm,
       first(reading_time ORDER BY depth DESC, reading_time) AS peak_ended_at
FROM hours
GROUP BY ALL
