WITH closures AS (
    SELECT site_id, closed_at, max(reopened_at) FILTER (reopened_at >= closed_at) AS reopened_at
    FROM supply_closures GROUP BY ALL
),
depths AS (SELECT nomeestacao, reading_time, max(mm) AS mm FROM readings GROUP BY ALL),
rain AS (
    SELECT site_id, closed_at, count(mm) AS readings, sum(mm)::DOUBLE AS rain_24h_mm
    FROM (SELECT *, unnest([closed_at::DATE - 1, closed_at::DATE]) AS day FROM closures)
    JOIN sampling_sites USING (site_id)
    JOIN depths ON nomeestacao = public_gauge AND reading_time::DATE = day
    WHERE reading_time > closed_at - INTERVAL 24 HOUR AND reading_time <= closed_at
    GROUP BY ALL
)
SELECT site_id, closed_at, reopened_at, coalesce(rain.readings, 0) AS readings, rain_24h_mm, (
    SELECT max(turbidez) FROM samples
    WHERE samples.site_id = closures.site_id
      AND data_coleta BETWEEN closed_at::DATE AND coalesce(reopened_at, closed_at)::DATE
) AS max_turbidez
FROM closures LEFT JOIN rain USING (site_id, closed_at)
