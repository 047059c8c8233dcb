WITH counted AS (
    SELECT aberto::DATE AS data, count(*) AS qtd,
        count(*) FILTER (descricao_resumida ILIKE '%application monitoring%') / count(*) AS tem_am
    FROM incidents WHERE aberto >= '2025-01-01' GROUP BY 1
), featured AS (
    SELECT *, lag(qtd, 1) OVER w AS lag_1, lag(qtd, 2) OVER w AS lag_2, lag(qtd, 7) OVER w AS lag_7,
        lag(qtd, 14) OVER w AS lag_14, lag(qtd, 30) OVER w AS lag_30,
        avg(qtd) OVER (w ROWS 2 PRECEDING) AS media_3d, avg(qtd) OVER (w ROWS 6 PRECEDING) AS media_7d,
        avg(qtd) OVER (w ROWS 13 PRECEDING) AS media_14d, avg(qtd) OVER (w ROWS 29 PRECEDING) AS media_30d,
        stddev_samp(qtd) OVER (w ROWS 6 PRECEDING) AS std_7d,
        media_7d - media_30d AS trend_7_30, lag_1 - lag_2 AS variacao_1d, lag_1 - lag_7 AS variacao_7d,
        month(data)::INT AS mes, (isodow(data) - 1)::INT AS dia_semana,
        lead(qtd, 1) OVER w AS target_d1, lead(qtd, 7) OVER w AS target_d7
    FROM counted
    WINDOW w AS (ORDER BY data)
)
SELECT *,
    CASE WHEN 5 * row_number() OVER (ORDER BY data) <= 4 * count(*) OVER () THEN 'treino' ELSE 'teste' END AS conjunto
FROM featured
WHERE lag_30 IS NOT NULL AND target_d7 IS NOT NULL
