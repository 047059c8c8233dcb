-- The last forecast written per series, horizon and day.
WITH named AS (
    SELECT *, lower(strip_accents(turno)) AS t,
        CASE WHEN turno IS NOT NULL THEN 'turno' WHEN regime IS NOT NULL THEN 'regime' ELSE 'total' END AS tipo,
        CASE WHEN turno IS NULL THEN coalesce(trim(regime, ' '), 'total')
             WHEN t LIKE '%madrug%' THEN 'Madrugada' WHEN t LIKE '%manh%' THEN 'Manhã'
             WHEN t LIKE '%tarde%' THEN 'Tarde' WHEN t LIKE '%noite%' OR t LIKE '%notur%' THEN 'Noite' END AS serie
    FROM forecast_log
)
SELECT tipo, serie, horizonte, data_alvo, previsto
FROM named
WHERE serie IS NOT NULL AND horizonte IS NOT NULL AND data_alvo IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tipo, serie, horizonte, data_alvo ORDER BY seq DESC) = 1
