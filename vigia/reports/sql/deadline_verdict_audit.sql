WITH judged AS (
    SELECT prioridade, kpi_violado,
           duracao > 3600 * CASE prioridade WHEN '1 - Crítica' THEN 4 WHEN '2 - Alta' THEN 4 WHEN '3 - Média' THEN 12
                                            WHEN '4 - Baixa' THEN 24 WHEN '5 - Muito Baixa' THEN 96 END AS too_long
    FROM incidents WHERE entrou_kpi = 'SIM')
SELECT prioridade,
       count(*) FILTER (kpi_violado IN ('SIM', 'NAO')) AS com_veredito,
       count(*) FILTER (kpi_violado = 'SIM' AND NOT too_long) AS so_na_origem,
       count(*) FILTER (kpi_violado = 'NAO' AND too_long) AS so_pela_duracao,
       100 * (so_na_origem + so_pela_duracao) / nullif(com_veredito, 0) AS divergencia_pct,
       count(*) FILTER (kpi_violado IS NULL) AS sem_veredito,
       count(*) FILTER (kpi_violado IS NULL AND too_long) AS violacoes_inferidas
FROM judged WHERE too_long IS NOT NULL
GROUP BY prioridade
