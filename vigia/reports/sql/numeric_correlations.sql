WITH variables AS (
    SELECT numero, duracao::DOUBLE AS duracao, CASE WHEN duracao >= 0 THEN ln(1 + duracao::DOUBLE) END AS duracao_log,
        tem_resolucao, tem_pai, tem_produto, tem_categoria, tem_subcategoria, tem_item_config, tem_cf, kpi_violado,
        kpi_nao_aplicavel
    FROM silver_incidents
    -- A row of nulls counts for no pair, but lists the pairs of an empty table.
    UNION ALL BY NAME SELECT NULL AS numero
), cells AS (
    FROM variables UNPIVOT INCLUDE NULLS (x FOR name IN (COLUMNS(* EXCLUDE (numero))))
)
SELECT a.name AS variavel_a, b.name AS variavel_b, count(a.x + b.x) AS n,
    CASE WHEN isfinite(corr(a.x, b.x)) THEN corr(a.x, b.x) END AS correlacao
FROM cells a JOIN cells b ON a.numero IS NOT DISTINCT FROM b.numero AND a.name < b.name
GROUP BY 1, 2
