-- The non-empty data lines of files with a valid header.
WITH numbered AS (
    SELECT file_name, received_at, header, unnest(lines) AS line,
           generate_subscripts(lines, 1) AS line_no
    FROM bulletin_files WHERE fault IS NULL
),
split AS (SELECT *, string_split(line, ';') AS cells FROM numbered WHERE line_no > 1 AND line <> '')
SELECT file_name, received_at, line_no, len(cells) = len(header) AS accepted,
       nullif(cells[list_position(header, 'nomeestacao')], '') AS nomeestacao,
       try_cast(regexp_extract(
           cells[list_position(header, 'datahora')],
           '^ *(\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?) *$', 1
       ) AS TIMESTAMP) AS reading_time,
       try_cast(regexp_extract(
           replace(cells[list_position(header, 'valormedida')], ',', '.'),
           '^ *([+-]?(\d+\.?\d*|\.\d+)) *$', 1
       ) AS DECIMAL(38, 18)) AS mm
FROM split
