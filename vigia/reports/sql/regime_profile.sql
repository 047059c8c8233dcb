WITH leading_categories AS (
    SELECT regime, list(categoria ORDER BY n DESC, categoria)[:3] AS categorias
    FROM (SELECT regime, categoria, count(*) AS n FROM regime_rows GROUP BY ALL)
    GROUP BY regime
)
SELECT regime, count(*) AS incidentes, 100 * count(*) / sum(count(*)) OVER () AS pct_volume,
    100 * count(*) FILTER (prioridade = '2 - Alta') / count(*) AS pct_p2,
    100 * count(*) FILTER (aberto_por = 'Manual') / count(*) AS pct_manual, median(horas) AS mediana_h, categorias
FROM regime_rows JOIN leading_categories USING (regime)
GROUP BY regime, categorias
