-- The last thirty days' incidents on assets, and whether the asset failed again within a day of the fix.
SELECT *, coalesce(
    lead(aberto) OVER (PARTITION BY item ORDER BY aberto, numero) BETWEEN resolvido AND resolvido + INTERVAL 24 HOUR,
    false) AS relapse
FROM asset_openings(silver_incidents)
WHERE aberto::DATE BETWEEN '2025-11-10' AND '2025-12-09'
