-- Each delivered file split into lines, with its header and what is wrong with it, if anything.
SELECT file_name, received_at,
       regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r?\n') AS lines,
       [lower(trim(name, ' ')) FOR name IN string_split(lines[1], ';')] AS header,
       CASE
           WHEN NOT file_name GLOB 'data_*.csv' THEN 'ignored'
           WHEN lines = [''] THEN 'empty'
           WHEN list_sort([
               name FOR name IN header IF name IN ('nomeestacao', 'datahora', 'valormedida')
           ]) <> ['datahora', 'nomeestacao', 'valormedida'] THEN 'bad_header'
       END AS fault
FROM rain_bulletins
