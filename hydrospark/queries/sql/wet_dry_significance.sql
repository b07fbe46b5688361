WITH labelled AS (
    SELECT * FROM measurements WHERE value IS NOT NULL AND condicao_tempo IN ('seco', 'chuvoso')
),
contests AS (
    SELECT site_id, parameter, sum((sign(wet.value - dry.value) + 1) / 2) AS u_statistic
    FROM labelled AS wet JOIN labelled AS dry USING (site_id, parameter)
    WHERE wet.condicao_tempo = 'chuvoso' AND dry.condicao_tempo = 'seco'
    GROUP BY ALL
),
sizes AS (
    SELECT site_id, parameter, sum(wet)::BIGINT AS wet_values, sum(t - wet)::BIGINT AS dry_values,
           sum(t) AS n, sum(t * t * t - t) AS ties, count(*) > 1 AS varies
    FROM (
        SELECT site_id, parameter, value, count(*) AS t,
               count(*) FILTER (condicao_tempo = 'chuvoso') AS wet
        FROM labelled GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT site_id, parameter, wet_values, dry_values, u_statistic,
       if(varies, (u_statistic - wet_values * dry_values / 2)
           / sqrt(wet_values * dry_values / 12 * (n + 1 - ties / (n * (n - 1)))), NULL) AS z_score,
       coalesce(abs(z_score) > 1.96, false) AS significant
FROM contests JOIN sizes USING (site_id, parameter)
