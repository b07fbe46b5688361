WITH RECURSIVE trimmed AS (
    SELECT site_id, parameter, list(value) AS remaining, count(*) AS total, 0 AS rounds
    FROM measurements WHERE value IS NOT NULL GROUP BY site_id, parameter
    UNION ALL
    SELECT site_id, parameter, inside, total, rounds + 1
    FROM (
        SELECT *, [v FOR v IN remaining IF v BETWEEN round(q1 - 1.5 * (q3 - q1), 6)
                                                 AND round(q3 + 1.5 * (q3 - q1), 6)] AS inside
        FROM (
            SELECT *, list_aggregate(remaining, 'quantile_cont', 0.25) AS q1,
                   list_aggregate(remaining, 'quantile_cont', 0.75) AS q3
            FROM trimmed
        )
    )
    WHERE len(inside) < len(remaining)
)
SELECT site_id, parameter, list_min(remaining) AS baseline_min, list_max(remaining) AS baseline_max,
       len(remaining) AS kept, total - len(remaining) AS removed, rounds
FROM trimmed
QUALIFY rounds = max(rounds) OVER (PARTITION BY site_id, parameter)
