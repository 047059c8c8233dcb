SELECT numero, s.produto,
    CASE WHEN lower(i.codigo_fechamento) <> 'outro' THEN i.codigo_fechamento ELSE s.codigo_fechamento END
        AS codigo_fechamento,
    i.descricao_resumida, coalesce(i.kpi_violado = 'SIM', false)::INT AS kpi_violado,
    coalesce(i.entrou_kpi = 'NAO', false)::INT AS kpi_nao_aplicavel,
    year(i.aberto)::INT AS ano_abertura, month(i.aberto)::INT AS mes_abertura
FROM incidents i JOIN silver_incidents s USING (numero)
