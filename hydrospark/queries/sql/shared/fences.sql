-- The outlier fences of each site and measure.
SELECT site_id, parameter, round(q1 - 1.5 * (q3 - q1), 6) AS low_fence,
       round(q3 + 1.5 * (q3 - q1), 6) AS high_fence
FROM (
    SELECT site_id, parameter, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
    FROM measurements GROUP BY ALL
)
