WITH outlook AS (
    SELECT horizonte, data_alvo, previsto,
           avg(real) OVER (PARTITION BY horizonte ORDER BY data_alvo
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS usual
    FROM forecast_vs_actual WHERE tipo = 'total' AND previsto IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY horizonte ORDER BY data_alvo = DATE '2025-12-09' DESC, data_alvo DESC) = 1),
teams AS (SELECT grupo_designado, count(*) AS n FROM silver_incidents WHERE grupo_designado IS NOT NULL GROUP BY 1),
products AS (SELECT produto, count(*) AS n FROM silver_incidents GROUP BY 1),
totals AS (
    SELECT count(*) AS incidentes, count(DISTINCT aberto::DATE) AS dias,
           count(aberto) / nullif(dias, 0) AS media_diaria,
           count(*) FILTER (entrou_kpi = 'SIM') AS elegiveis,
           count(*) FILTER (entrou_kpi = 'SIM' AND kpi_violado = 1) AS violacoes,
           100 * violacoes / nullif(elegiveis, 0) AS violacao_pct
    FROM silver_incidents)
SELECT totals.*,
       (SELECT coalesce(list(grupo_designado ORDER BY n DESC, grupo_designado)[:3], []) FROM teams) AS equipes,
       (SELECT coalesce(list(produto ORDER BY n DESC, produto)[:3], []) FROM products) AS produtos,
       d1.data_alvo AS data_d1, d1.previsto AS previsto_d1,
       100 * (d1.previsto - d1.usual) / nullif(d1.usual, 0) AS vs_media_d1_pct,
       d7.data_alvo AS data_d7, d7.previsto AS previsto_d7,
       100 * (d7.previsto - d7.usual) / nullif(d7.usual, 0) AS vs_media_d7_pct
FROM totals LEFT JOIN outlook d1 ON d1.horizonte = 'D+1' LEFT JOIN outlook d7 ON d7.horizonte = 'D+7'
