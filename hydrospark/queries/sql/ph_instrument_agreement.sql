SELECT site_id, min(ph_kit) AS kit_min, max(ph_kit) AS kit_max, min(ph_sonda) AS probe_min,
       max(ph_sonda) AS probe_max, count(ph_sonda - ph_kit) AS pairs,
       avg(ph_sonda - ph_kit) AS mean_difference, avg(abs(ph_sonda - ph_kit)) AS mean_abs_difference
FROM samples
GROUP BY site_id
