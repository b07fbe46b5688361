-- The greatest positive value of each station and time.
SELECT nomeestacao, reading_time, max(mm) AS mm FROM readings WHERE mm > 0 GROUP BY ALL
