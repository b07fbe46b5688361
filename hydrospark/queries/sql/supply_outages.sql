WITH closures AS (
    SELECT site_id, closed_at, max(reopened_at) FILTER (reopened_at >= closed_at) AS reopened_at
    FROM supply_closures GROUP BY ALL
),
openings AS (
    SELECT site_id, closed_at FROM closures AS this
    WHERE NOT EXISTS (
        SELECT 1 FROM closures AS earlier
        WHERE earlier.site_id = this.site_id
          AND earlier.closed_at < this.closed_at AND earlier.reopened_at >= this.closed_at
    )
)
SELECT openings.site_id, openings.closed_at, max(closures.reopened_at) AS reopened_at,
       count(*) AS closures,
       (epoch_us(max(closures.reopened_at)) - epoch_us(openings.closed_at)) / 3600e6 AS hours
FROM closures
ASOF JOIN openings
    ON closures.site_id = openings.site_id AND closures.closed_at >= openings.closed_at
GROUP BY openings.site_id, openings.closed_at
