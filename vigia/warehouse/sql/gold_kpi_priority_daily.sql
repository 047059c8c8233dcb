SELECT prioridade, aberto::DATE AS data_referencia, count(*) AS total_incidentes,
    sum(kpi_violado)::BIGINT AS total_violacoes,
    ((20000 * sum(kpi_violado)::BIGINT + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(8, 2) AS pct_violacao
FROM silver_incidents
WHERE prioridade IS NOT NULL AND aberto IS NOT NULL
GROUP BY 1, 2
