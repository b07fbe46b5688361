WITH arrivals AS (
    SELECT nomeestacao, received_at AS silent_since,
           lead(received_at) OVER (PARTITION BY nomeestacao ORDER BY received_at) AS back_at
    FROM (SELECT DISTINCT nomeestacao, received_at FROM rain_readings WHERE nomeestacao <> '')
)
SELECT arrivals.*, (epoch_us(coalesce(back_at, latest)) - epoch_us(silent_since)) / 3600e6
           AS silent_hours
FROM arrivals, (SELECT max(received_at) AS latest FROM rain_readings)
WHERE silent_hours > 24
