WITH flags AS (
    SELECT site_id, COLUMNS(* EXCLUDE (site_id, nomeestacao, unreadable_cells)) IS NULL FROM samples
)
SELECT site_id, field, count(*) AS samples, count(*) FILTER (absent) AS missing,
       count(*) FILTER (NOT absent) / count(*) AS share_present
FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE site_id) INTO NAME field VALUE absent)
GROUP BY site_id, field
