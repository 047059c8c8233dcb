SELECT categoria, (row_number() OVER (ORDER BY round(sum(d.horas), 8) DESC, categoria))::INT AS posicao,
    sum(d.horas) AS horas, count(*) AS incidentes
FROM dashboard_rows d
WHERE resolution AND resolvido::DATE BETWEEN '2025-11-10' AND '2025-12-09'
GROUP BY categoria
QUALIFY posicao <= 10
