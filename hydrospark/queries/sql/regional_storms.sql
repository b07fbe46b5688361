WITH RECURSIVE heavy AS (
    SELECT nomeestacao, data, precipitacao_mm, row_number() OVER (ORDER BY data, nomeestacao) AS id
    FROM daily WHERE data IS NOT NULL AND precipitacao_mm >= 20
),
placed AS (SELECT * FROM gauges WHERE abs(latitude) <= 90 AND abs(longitude) <= 180),
neighbours AS (
    SELECT a.nomeestacao AS here, b.nomeestacao AS there
    FROM placed AS a, placed AS b
    WHERE 2 * 6371 * asin(least(1, sqrt(
        sin(radians(b.latitude - a.latitude) / 2) ** 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * sin(radians(b.longitude - a.longitude) / 2) ** 2
    ))) <= 15
    UNION
    SELECT nomeestacao, nomeestacao FROM heavy
),
links AS (
    SELECT a.id, b.id AS other
    FROM heavy AS a
    JOIN neighbours ON a.nomeestacao = here
    JOIN heavy AS b ON b.nomeestacao = there AND abs(a.data - b.data) <= 1
),
reached AS (
    SELECT id, id AS origin FROM heavy
    UNION
    SELECT other, origin FROM reached JOIN links USING (id) WHERE other > origin
)
SELECT nomeestacao, data, precipitacao_mm, min(data) OVER members AS storm_start,
       max(data) OVER members AS storm_end, arg_min(nomeestacao, id) OVER members AS storm_station,
       count(*) OVER members AS storm_size
FROM heavy JOIN (SELECT id, min(origin) AS storm FROM reached GROUP BY id) USING (id)
WINDOW members AS (PARTITION BY storm)
