SELECT site_id, data_coleta, if(reported, tds, salinidade) AS salinidade,
       if(reported, corrected.salinidade, tds) AS tds, reported AS swapped
FROM corrected
