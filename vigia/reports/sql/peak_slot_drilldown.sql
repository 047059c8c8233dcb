WITH slot AS (SELECT * FROM silver_incidents WHERE isodow(aberto) = 2 AND hour(aberto) IN (9, 10))
SELECT dimensao, valor, (row_number() OVER (PARTITION BY dimensao ORDER BY count(*) DESC, valor))::INT AS posicao,
    count(*) AS incidentes, 100 * count(*) / (SELECT count(*) FROM slot) AS pct
FROM (
    SELECT unnest(['aberto_por', 'prioridade', 'produto', 'categoria', 'grupo_designado', 'descricao_resumida'])
            AS dimensao,
        unnest([aberto_por, prioridade, produto, categoria, grupo_designado, descricao_resumida]) AS valor,
        unnest([NULL, NULL, 5, 5, 5, 10]) AS kept
    FROM slot
)
WHERE valor IS NOT NULL
GROUP BY dimensao, valor, kept
QUALIFY kept IS NULL OR posicao <= kept
