WITH filled AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM silver_incidents) ON COLUMNS(*) INTO NAME own VALUE preenchidos)
SELECT posicao, origem, coluna, (SELECT count(*) FROM incidents) AS linhas, preenchidos
FROM (VALUES
    (1, 'numero', 'Número', 'numero'),
    (2, 'prioridade', 'Prioridade', 'prioridade'),
    (3, 'produto', 'Produto', 'produto'),
    (4, 'categoria', 'Categoria', 'categoria'),
    (5, 'subcategoria', 'Subcategoria', 'subcategoria'),
    (6, 'grupo_designado', 'Grupo designado', 'grupo_designado'),
    (7, 'item_configuracao', 'Item de configuração', 'item_de_configuracao'),
    (8, 'aberto', 'Aberto', 'aberto'),
    (9, 'resolvido', 'Resolvido', 'resolvido'),
    (10, 'encerrado', 'Encerrado', 'encerrado'),
    (11, 'duracao', 'Duração', 'duracao'),
    (12, 'codigo_fechamento', 'Código de fechamento', 'codigo_de_fechamento'),
    (13, 'descricao_resumida', 'Descrição resumida', 'descricao_resumida'),
    (14, 'solucao', 'Solução', 'solucao'),
    (15, 'aberto_por', 'Aberto por', 'aberto_por'),
    (16, 'incidente_pai', 'Incidente Pai', 'incidente_pai'),
    (17, 'status', 'Status', 'status'),
    (18, 'entrou_kpi', 'Entrou para KPI?', 'entrou_para_kpi'),
    (19, 'kpi_violado_texto', 'KPI Violado?', 'kpi_violado'),
    (20, 'tem_resolucao', 'tem_resolucao', 'tem_resolucao'),
    (21, 'tem_pai', 'tem_pai', 'tem_pai'),
    (22, 'tem_produto', 'tem_produto', 'tem_produto'),
    (23, 'tem_categoria', 'tem_categoria', 'tem_categoria'),
    (24, 'tem_subcategoria', 'tem_subcategoria', 'tem_subcategoria'),
    (25, 'tem_item_config', 'tem_item_config', 'tem_item_config'),
    (26, 'tem_cf', 'tem_cf', 'tem_cf'),
    (27, 'kpi_violado', 'kpi_violado', 'kpi_violado_2'),
    (28, 'kpi_nao_aplicavel', 'kpi_nao_aplicavel', 'kpi_nao_aplicavel')
) AS names (posicao, own, origem, coluna)
JOIN filled USING (own)
