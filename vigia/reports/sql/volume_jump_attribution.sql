WITH dated AS (
    SELECT *, month(aberto) AS m FROM silver_incidents WHERE aberto::DATE BETWEEN '2025-06-01' AND '2025-12-31'
), counted AS (
    SELECT dimensao, valor, count(*) FILTER (m < 9) AS antes, count(*) FILTER (m = 9) AS durante,
        count(*) FILTER (m > 9) AS depois
    FROM (
        SELECT m, unnest(['produto', 'categoria', 'grupo_designado', 'status', 'aberto_por']) AS dimensao,
            unnest([produto, categoria, grupo_designado, status, aberto_por]) AS valor
        FROM dated
    ) WHERE valor IS NOT NULL GROUP BY ALL
)
SELECT *, coalesce(100 * antes / nullif(sum(antes) OVER whole, 0), 0) AS pct_antes,
    coalesce(100 * durante / nullif(sum(durante) OVER whole, 0), 0) AS pct_durante,
    coalesce(100 * depois / nullif(sum(depois) OVER whole, 0), 0) AS pct_depois,
    pct_durante - pct_antes AS ganho_pp,
    100 * (durante - antes) / (SELECT nullif(count(*) FILTER (m = 9) - count(*) FILTER (m < 9), 0) FROM dated)
        AS explicado_pct
FROM counted
WINDOW whole AS (PARTITION BY dimensao)
