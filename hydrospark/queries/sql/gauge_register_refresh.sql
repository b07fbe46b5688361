WITH written AS (
    SELECT nomeestacao, (line.received_at, file_name, line_no) AS place, header,
           string_split(lines[line_no], ';') AS cells
    FROM bulletin_lines AS line JOIN bulletin_files USING (file_name)
    WHERE accepted AND nomeestacao IS NOT NULL
),
typed AS (
    SELECT nomeestacao, place, nullif(cells[list_position(header, 'municipio')], '') AS town,
           [
               try_cast(regexp_extract(
                   replace(cells[list_position(header, axis)], ',', '.'), '^ *([+-]?[0-9.]+) *$', 1
               ) AS DOUBLE) FOR axis IN ['latitude', 'longitude']
           ] AS spot
    FROM written
),
reports AS (
    SELECT nomeestacao, last(town ORDER BY place) FILTER (town IS NOT NULL) AS town,
           last(spot ORDER BY place) FILTER (abs(spot[1]) <= 90 AND abs(spot[2]) <= 180) AS spot
    FROM typed GROUP BY ALL
),
register AS (SELECT *, abs(latitude) <= 90 AND abs(longitude) <= 180 AS placed FROM gauges)
SELECT nomeestacao, register.nomeestacao IS NOT NULL AS listed, town AS reported_municipality,
       spot[1] AS reported_latitude, spot[2] AS reported_longitude,
       coalesce(nullif(municipality, ''), town) AS municipality,
       if(placed, latitude, spot[1]) AS latitude, if(placed, longitude, spot[2]) AS longitude
FROM register FULL JOIN reports USING (nomeestacao)
