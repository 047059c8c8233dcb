WITH gaps AS (
    SELECT aberto_por, status, entrou_kpi,
           unnest(['produto', 'categoria', 'subcategoria', 'item_configuracao',
                   'resolvido', 'codigo_fechamento', 'solucao', 'kpi_violado']) AS coluna,
           unnest([produto, categoria, subcategoria, item_configuracao,
                   resolvido::VARCHAR, codigo_fechamento, solucao, kpi_violado]) AS content
    FROM incidents),
explained AS (
    SELECT coluna, content, unnest(['aberto_por', 'status', 'entrou_kpi']) AS dimensao,
           unnest([aberto_por, status, entrou_kpi]) AS valor
    FROM gaps)
SELECT coluna, dimensao, valor, count(*) AS incidentes, count(*) - count(content) AS nulos,
       100 * nulos / incidentes AS nulos_pct
FROM explained WHERE valor IS NOT NULL
GROUP BY coluna, dimensao, valor
