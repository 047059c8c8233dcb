WITH recent AS (
    SELECT numero, data, turno FROM dashboard_rows WHERE data >= '2025-01-01'
), shifts AS (
    SELECT data, unnest(['Madrugada', 'Manhã', 'Tarde', 'Noite']) AS turno, unnest([0, 1, 2, 3]) AS turno_code
    FROM (SELECT unnest(generate_series(min(data), max(data), INTERVAL 1 DAY))::DATE AS data FROM recent)
), featured AS (
    SELECT *, lag(qtd, 1) OVER w AS lag_1, lag(qtd, 7) OVER w AS lag_7, lag(qtd, 14) OVER w AS lag_14,
        avg(qtd) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS media_7d,
        avg(qtd) OVER (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS media_14d,
        month(data)::INT AS mes, (isodow(data) - 1)::INT AS dia_semana, (isodow(data) > 5)::INT AS fim_de_semana
    FROM (SELECT data, turno, turno_code, count(numero) AS qtd
          FROM shifts LEFT JOIN recent USING (data, turno) GROUP BY ALL)
    WINDOW w AS (PARTITION BY turno ORDER BY data)
)
SELECT *,
    CASE WHEN 5 * row_number() OVER (ORDER BY data, turno_code) <= 4 * count(*) OVER () THEN 'treino' ELSE 'teste' END
        AS conjunto
FROM featured
WHERE lag_14 IS NOT NULL
