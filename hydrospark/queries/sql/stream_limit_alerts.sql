SELECT DISTINCT site_id, data_coleta, parameter, value, if(value < lo, 'below', 'above') AS side,
       if(value < lo, lo, hi) AS limit_value, nullif(river, '') AS river
FROM measurements JOIN limits USING (parameter) LEFT JOIN sampling_sites USING (site_id)
WHERE value < lo OR value > hi
