WITH counted AS (
    SELECT aberto::DATE AS data, produto, count(*) AS incidentes
    FROM silver_incidents WHERE aberto IS NOT NULL GROUP BY ALL
)
SELECT *, (row_number() OVER ranked)::INT AS posicao,
    100 * sum(incidentes) OVER ranked / sum(incidentes) OVER whole AS acumulado_pct,
    10 * (sum(incidentes) OVER ranked - incidentes) < 8 * sum(incidentes) OVER whole AS no_top_80,
    CASE WHEN 3 * incidentes >= 2 * max(incidentes) OVER whole THEN 'vermelho'
         WHEN 3 * incidentes >= max(incidentes) OVER whole THEN 'amarelo' ELSE 'verde' END AS nivel
FROM counted
WINDOW whole AS (PARTITION BY data), ranked AS (PARTITION BY data ORDER BY incidentes DESC, produto)
