WITH compared AS (SELECT * FROM forecast_vs_actual WHERE previsto IS NOT NULL AND "real" IS NOT NULL)
SELECT 'risco_produto' AS pergunta, produto AS rotulo, count(*) AS n, avg(pct) AS valor
FROM risk_work_queue WHERE produto IS NOT NULL GROUP BY 2
UNION ALL (
    SELECT 'top_itens', item_configuracao, count(*), NULL FROM silver_incidents GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 5
)
UNION ALL (
    SELECT 'produtos_violados', produto, count(*), NULL FROM silver_incidents WHERE kpi_violado = 1
    GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 5
)
UNION ALL SELECT 'status', status, count(*), NULL FROM incidents WHERE status IS NOT NULL GROUP BY 2
UNION ALL SELECT 'ultimas_24h', prioridade, count(*), NULL FROM incidents
    WHERE prioridade IS NOT NULL AND aberto + INTERVAL 24 HOUR >= (SELECT max(aberto) FROM incidents) GROUP BY 2
UNION ALL SELECT 'd7', data_alvo::VARCHAR, "real", previsto FROM compared WHERE tipo = 'total' AND horizonte = 'D+7'
UNION ALL SELECT 'turno', serie, sum("real")::BIGINT, sum(previsto)::DOUBLE
FROM compared WHERE tipo = 'turno' GROUP BY 2
