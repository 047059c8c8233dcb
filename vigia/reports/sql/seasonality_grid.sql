WITH counted AS (
    SELECT coalesce(m, 'todos') AS mes, coalesce(d, -1) AS dia_semana, coalesce(h, -1) AS hora, count(*) AS n
    FROM (SELECT strftime(aberto, '%Y-%m') AS m, isodow(aberto) - 1 AS d, hour(aberto) AS h
          FROM incidents WHERE aberto IS NOT NULL)
    GROUP BY CUBE (m, d, h) HAVING count(*) > 0
), grid AS (
    SELECT * FROM (SELECT DISTINCT mes FROM counted), range(-1, 7) AS a (dia_semana), range(-1, 24) AS b (hora)
)
SELECT mes, dia_semana::INT AS dia_semana, hora::INT AS hora, coalesce(n, 0) AS incidentes,
    100 * coalesce(n, 0) / max(n) OVER (PARTITION BY mes) AS pct_do_mes,
    row_number() OVER (
        PARTITION BY mes ORDER BY dia_semana = -1 OR hora = -1, coalesce(n, 0) DESC, dia_semana, hora) = 1 AS pico
FROM grid LEFT JOIN counted USING (mes, dia_semana, hora)
