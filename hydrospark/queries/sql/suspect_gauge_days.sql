WITH days AS (
    SELECT nomeestacao, data, precipitacao_mm::DECIMAL(22, 1) AS mm, municipality
    FROM daily JOIN gauges USING (nomeestacao)
    WHERE numero_leituras >= 5 AND precipitacao_mm IS NOT NULL AND municipality <> ''
)
SELECT own.nomeestacao, data, own.mm::DOUBLE AS precipitacao_mm, municipality, count(*) AS peers,
       avg(peer.mm) AS peer_mean_mm,
       CASE
           WHEN own.mm >= 50 AND own.mm * count(*) >= 10 * sum(peer.mm) THEN 'spike'
           WHEN own.mm <= 0 AND min(peer.mm) >= 10 THEN 'blocked'
       END AS finding
FROM days AS own JOIN days AS peer USING (municipality, data)
WHERE own.nomeestacao <> peer.nomeestacao
GROUP BY own.nomeestacao, data, own.mm, municipality
HAVING peers >= 2 AND finding IS NOT NULL
