-- Every gauge line, as written and typed.
SELECT nullif(COLUMNS(* EXCLUDE received_at), ''), received_at,
       try_cast(regexp_extract(
           datahora, '^ *(\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?) *$', 1
       ) AS TIMESTAMP) AS reading_time,
       try_cast(regexp_extract(
           replace(valormedida, ',', '.'), '^ *([+-]?(\d+\.?\d*|\.\d+)) *$', 1
       ) AS DECIMAL(38, 18)) AS mm
FROM rain_readings
