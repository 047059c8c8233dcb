SELECT aberto::DATE AS data_referencia, count(*) AS total_abertos,
    count(*) FILTER (status IN ('Encerrado', 'Encerrado Automaticamente')) AS total_encerrados,
    sum(kpi_violado)::BIGINT AS total_violacoes_kpi,
    ((20000 * sum(kpi_violado)::BIGINT + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(8, 2) AS pct_violacao
FROM silver_incidents
WHERE aberto IS NOT NULL
GROUP BY 1
