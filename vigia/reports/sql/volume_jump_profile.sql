WITH september AS (
    SELECT * FROM silver_incidents WHERE aberto::DATE BETWEEN '2025-09-01' AND '2025-09-30'
), dominant AS (
    SELECT produto, grupo_designado, categoria, status, aberto_por, count(*) AS perfil_n,
        100 * count(*) / (SELECT count(*) FROM september) AS perfil_pct
    FROM september
    WHERE grupo_designado IS NOT NULL AND status IS NOT NULL AND aberto_por IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5 ORDER BY perfil_n DESC, 1, 2, 3, 4, 5 LIMIT 1
), titles AS (
    SELECT descricao_resumida AS descricao,
        (row_number() OVER (ORDER BY count(*) DESC, descricao_resumida))::INT AS posicao,
        count(*) AS no_perfil
    FROM september JOIN dominant USING (produto, grupo_designado, categoria, status, aberto_por)
    WHERE descricao_resumida IS NOT NULL
    GROUP BY descricao_resumida QUALIFY posicao <= 10
)
SELECT titles.*,
    (SELECT count(*) FROM incidents
     WHERE descricao_resumida = descricao AND aberto::DATE BETWEEN '2025-06-01' AND '2025-08-31') AS antes,
    (SELECT count(*) FROM september WHERE descricao_resumida = descricao) AS durante, dominant.*
FROM titles, dominant
