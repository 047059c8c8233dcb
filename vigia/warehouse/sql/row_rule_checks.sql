-- Silver rows, each with the list of all row rules and whether it breaks them.
SELECT *, [
    {regra: 'nulo:prioridade', broken: prioridade IS NULL},
    {regra: 'nulo:produto', broken: produto IS NULL},
    {regra: 'nulo:categoria', broken: categoria IS NULL},
    {regra: 'nulo:subcategoria', broken: subcategoria IS NULL},
    {regra: 'nulo:grupo_designado', broken: grupo_designado IS NULL},
    {regra: 'nulo:item_configuracao', broken: item_configuracao IS NULL},
    {regra: 'nulo:aberto', broken: aberto IS NULL},
    {regra: 'nulo:resolvido', broken: resolvido IS NULL},
    {regra: 'nulo:encerrado', broken: encerrado IS NULL},
    {regra: 'nulo:duracao', broken: duracao IS NULL},
    {regra: 'nulo:codigo_fechamento', broken: codigo_fechamento IS NULL},
    {regra: 'nulo:descricao_resumida', broken: descricao_resumida IS NULL},
    {regra: 'nulo:solucao', broken: solucao IS NULL},
    {regra: 'nulo:aberto_por', broken: aberto_por IS NULL},
    {regra: 'nulo:status', broken: status IS NULL},
    {regra: 'nulo:entrou_kpi', broken: entrou_kpi IS NULL},
    {regra: 'nulo:kpi_violado_texto', broken: kpi_violado_texto IS NULL},
    {regra: 'dominio:prioridade',
     broken: prioridade NOT IN ('1 - Crítica', '2 - Alta', '3 - Média', '4 - Baixa', '5 - Muito Baixa')},
    {regra: 'dominio:status',
     broken: status NOT IN ('Aguardando Problema', 'Encerrado', 'Encerrado Automaticamente', 'Sem Intervenção')},
    {regra: 'dominio:entrou_kpi', broken: entrou_kpi NOT IN ('SIM', 'NAO')},
    {regra: 'dominio:kpi_violado_texto', broken: kpi_violado_texto NOT IN ('SIM', 'NAO', 'NAO_APLICAVEL')},
    {regra: 'flag:tem_resolucao', broken: tem_resolucao NOT IN (0, 1)},
    {regra: 'flag:tem_pai', broken: tem_pai NOT IN (0, 1)},
    {regra: 'flag:tem_produto', broken: tem_produto NOT IN (0, 1)},
    {regra: 'flag:tem_categoria', broken: tem_categoria NOT IN (0, 1)},
    {regra: 'flag:tem_subcategoria', broken: tem_subcategoria NOT IN (0, 1)},
    {regra: 'flag:tem_item_config', broken: tem_item_config NOT IN (0, 1)},
    {regra: 'flag:tem_cf', broken: tem_cf NOT IN (0, 1)},
    {regra: 'flag:kpi_violado', broken: kpi_violado NOT IN (0, 1)},
    {regra: 'flag:kpi_nao_aplicavel', broken: kpi_nao_aplicavel NOT IN (0, 1)},
    {regra: 'datas', broken: encerrado < aberto}] AS checks
FROM silver_rules(input_rows)
