WITH monthly AS (
    SELECT date_trunc('month', aberto)::DATE AS mes, count(*) AS incidentes,
        count(*) / count(DISTINCT aberto::DATE) AS media_diaria,
        count(*) FILTER (status = 'Sem Intervenção') AS automaticos,
        count(*) FILTER (status IS DISTINCT FROM 'Sem Intervenção') AS humanos,
        count(*) FILTER (entrou_kpi = 'SIM') AS elegiveis, sum(kpi_violado)::BIGINT AS violacoes,
        100 * avg(1 - kpi_violado) FILTER (entrou_kpi = 'SIM') AS cumprimento_pct,
        100 * avg(tem_resolucao) FILTER (status IN ('Encerrado', 'Encerrado Automaticamente')) AS solucao_pct
    FROM silver_incidents WHERE aberto IS NOT NULL GROUP BY 1
)
SELECT m.*, m.violacoes - coalesce(earlier.violacoes, 0) AS delta_violacoes,
    m.cumprimento_pct - earlier.cumprimento_pct AS delta_cumprimento
FROM monthly m LEFT JOIN monthly earlier ON earlier.mes = m.mes - INTERVAL 1 MONTH
