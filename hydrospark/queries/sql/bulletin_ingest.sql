SELECT file_name, line_no, nomeestacao, reading_time, mm::DOUBLE AS rain_mm
FROM bulletin_lines
WHERE accepted
