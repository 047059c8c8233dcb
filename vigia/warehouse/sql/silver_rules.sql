-- Raw incidents with their gaps filled, presence flags and the settled deadline verdict.
WITH flagged AS (
    SELECT * REPLACE (
            coalesce(resolvido, encerrado) AS resolvido,
            CASE WHEN produto IS NOT NULL THEN produto
                 WHEN aberto_por = 'Monitoramento' THEN 'MONITORING_AUTO'
                 ELSE 'MANUAL_NAO_CLASSIFICADO' END AS produto),
        CASE WHEN entrou_kpi = 'NAO' THEN 'NAO_APLICAVEL'
             WHEN kpi_violado IS NOT NULL THEN kpi_violado
             WHEN duracao > 3600 * CASE prioridade WHEN '1 - Crítica' THEN 4 WHEN '2 - Alta' THEN 4
                 WHEN '3 - Média' THEN 12 WHEN '4 - Baixa' THEN 24 WHEN '5 - Muito Baixa' THEN 96 END THEN 'SIM'
             ELSE 'NAO' END AS kpi_violado_texto,
        (resolvido IS NOT NULL)::INT AS tem_resolucao,
        (incidente_pai IS NOT NULL)::INT AS tem_pai,
        (produto IS NOT NULL)::INT AS tem_produto,
        (categoria IS NOT NULL)::INT AS tem_categoria,
        (subcategoria IS NOT NULL)::INT AS tem_subcategoria,
        (item_configuracao IS NOT NULL)::INT AS tem_item_config,
        (codigo_fechamento IS NOT NULL AND codigo_fechamento <> 'Outro')::INT AS tem_cf
    FROM input_rows
), categorised AS (
    SELECT * EXCLUDE (kpi_violado) REPLACE (
        CASE WHEN categoria IS NOT NULL THEN categoria
             WHEN produto LIKE '%MONITORING%' THEN 'INFRA_Monitoramento'
             ELSE 'NAO_CLASSIFICADO_OUTROS' END AS categoria)
    FROM flagged
)
SELECT * REPLACE (
        coalesce(subcategoria, categoria || '_Geral') AS subcategoria,
        coalesce(item_configuracao, 'SEM_IC') AS item_configuracao,
        CASE WHEN lower(trim(codigo_fechamento, ' ')) <> 'outro' THEN codigo_fechamento
             WHEN status = 'Sem Intervenção' THEN 'AUTO_SEM_INTERVENCAO'
             WHEN status = 'Encerrado Automaticamente' THEN 'AUTO_ENCERRADO'
             ELSE 'NAO_DOCUMENTADO' END AS codigo_fechamento,
        CASE WHEN solucao IS NOT NULL THEN solucao
             WHEN status = 'Sem Intervenção' OR resolvido IS NULL THEN 'SEM_SOLUCAO'
             ELSE 'NAO_DOCUMENTADA' END AS solucao),
    (kpi_violado_texto = 'SIM')::INT AS kpi_violado,
    (kpi_violado_texto = 'NAO_APLICAVEL')::INT AS kpi_nao_aplicavel
FROM categorised
