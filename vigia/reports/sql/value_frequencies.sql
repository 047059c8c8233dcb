SELECT coluna, valor, count(*) AS incidentes, 100 * count(*) / sum(count(*)) OVER (PARTITION BY coluna) AS pct,
    100 * avg(tem_resolucao) AS resolucao_pct,
    row_number() OVER (PARTITION BY coluna ORDER BY count(*) DESC, valor) AS posicao
FROM silver_incidents UNPIVOT (valor FOR coluna IN (
    prioridade, produto, categoria, subcategoria, grupo_designado, item_configuracao, codigo_fechamento, solucao,
    aberto_por, status, entrou_kpi, kpi_violado_texto))
GROUP BY coluna, valor
