WITH stacked AS (
    SELECT unnest(['grupo_designado', 'produto', 'categoria', 'prio']) AS dimensao,
        unnest([grupo_designado, produto, categoria, prio]) AS valor, kpi_violado, p
    FROM dashboard_rows LEFT JOIN valid_scores USING (numero)
), counted AS (
    SELECT dimensao, valor, count(*) AS incidentes, sum(kpi_violado)::BIGINT AS violacoes, count(p) AS pontuados,
        100 * avg(p) AS risco_medio_pct, count(*) FILTER (p >= 0.9) AS critico,
        count(*) FILTER (p >= 0.75 AND p < 0.9) AS alto, count(*) FILTER (p >= 0.6 AND p < 0.75) AS medio,
        count(*) FILTER (p < 0.6) AS baixo
    FROM stacked WHERE valor IS NOT NULL GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY dimensao ORDER BY critico + alto DESC, medio DESC, valor) AS posicao
FROM counted
