WITH dated AS (SELECT * FROM silver_incidents WHERE aberto IS NOT NULL)
SELECT numero, CASE WHEN prioridade = '1 - Crítica' THEN '2 - Alta' ELSE prioridade END AS prioridade, produto,
    CASE WHEN categoria IN (SELECT categoria FROM dated GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 30)
         THEN categoria ELSE 'OUTROS' END AS categoria,
    CASE WHEN subcategoria IN (SELECT subcategoria FROM dated GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 30)
         THEN subcategoria ELSE 'OUTROS' END AS subcategoria,
    grupo_designado,
    CASE WHEN item_configuracao IN (SELECT item_configuracao FROM dated GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 100)
         THEN item_configuracao ELSE 'OUTROS' END AS item_configuracao,
    aberto_por, hour(aberto)::INT AS hora, (isodow(aberto) - 1)::INT AS dia_semana,
    (isodow(aberto) > 5)::INT AS fim_de_semana, month(aberto)::INT AS mes,
    coalesce(descricao_resumida ILIKE '%application monitoring%', false)::INT AS tem_am
FROM dated
