WITH judged AS (
    SELECT *, CASE
                  WHEN value IS NULL THEN 'missing'
                  WHEN value < lo THEN 'below'
                  WHEN value > hi THEN 'above'
                  ELSE 'within'
              END AS verdict
    FROM measurements JOIN limits USING (parameter)
)
SELECT site_id, parameter, min(value) AS min_value, max(value) AS max_value,
       count(*) FILTER (verdict = 'below') AS below_range,
       count(*) FILTER (verdict = 'within') AS within_range,
       count(*) FILTER (verdict = 'above') AS above_range,
       count(*) FILTER (verdict = 'missing') AS missing
FROM judged
GROUP BY ALL
