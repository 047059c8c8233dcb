SELECT item, row_number() OVER (ORDER BY count(*) DESC, item) AS posicao, count(*) AS incidentes,
    count(DISTINCT aberto::DATE) AS dias, count(*) FILTER (relapse) AS recaidas,
    first(produto ORDER BY product_count DESC, produto) AS produto,
    first(grupo_designado ORDER BY team_count DESC, grupo_designado) AS equipe
FROM (
    SELECT *, count(produto) OVER (PARTITION BY item, produto) AS product_count,
        count(grupo_designado) OVER (PARTITION BY item, grupo_designado) AS team_count
    FROM recent_relapses
)
GROUP BY item
