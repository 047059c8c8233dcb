SELECT numero, aberto, prio, turno, grupo_designado, produto, status, kpi_violado_texto, descricao_resumida
FROM dashboard_rows
WHERE data BETWEEN '2025-11-10' AND '2025-12-09' AND prio IN ('P1', 'P2', 'P3') AND turno IN ('Manhã', 'Tarde')
    AND (produto ILIKE '%monitoring%' OR categoria ILIKE '%monitoring%' OR item_configuracao ILIKE '%monitoring%'
        OR descricao_resumida ILIKE '%monitoring%')
