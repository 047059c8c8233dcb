SELECT atributo, valor, count(*) / (SELECT count(*) FROM clustering_features) AS media,
    sqrt(count(*) * ((SELECT count(*) FROM clustering_features) - count(*)))
        / (SELECT count(*) FROM clustering_features) AS desvio
FROM clustering_features UNPIVOT (valor FOR atributo IN (
    prioridade, produto, categoria, subcategoria, grupo_designado, item_configuracao, aberto_por))
GROUP BY atributo, valor
UNION ALL
SELECT atributo, '', avg(x), stddev_pop(x)
FROM clustering_features UNPIVOT (x FOR atributo IN (hora, dia_semana, fim_de_semana, mes, tem_am))
GROUP BY atributo
