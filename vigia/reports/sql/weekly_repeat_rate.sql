WITH marked AS (
    SELECT aberto, status IS DISTINCT FROM 'Sem Intervenção' AS human,
        coalesce(aberto <= lag(aberto) OVER (PARTITION BY item ORDER BY aberto, numero) + INTERVAL 168 HOUR, false)
            AS repeats
    FROM asset_openings(incidents)
    WHERE aberto::DATE BETWEEN '2025-09-10' AND '2025-12-09'
)
SELECT date_trunc('week', aberto)::DATE AS semana, count(*) AS incidentes, 100 * avg(repeats::INT) AS repeticao_pct,
    count(*) FILTER (human) AS humanos, 100 * avg(repeats::INT) FILTER (human) AS repeticao_humana_pct
FROM marked
WHERE aberto >= '2025-09-17'
GROUP BY 1
