WITH recent AS (
    SELECT * FROM regime_rows WHERE data >= '2025-01-01'
), grid AS (
    SELECT * FROM (SELECT DISTINCT regime FROM recent),
        (SELECT unnest(generate_series(min(data), max(data), INTERVAL 1 DAY))::DATE AS data FROM recent)
), counted AS (
    SELECT regime, data, count(numero) AS qtd,
        count(*) FILTER (descricao_resumida ILIKE '%application monitoring%') / count(*) AS tem_am
    FROM grid LEFT JOIN recent USING (regime, data) GROUP BY ALL
)
SELECT *, lag(qtd, 1) OVER w AS lag_1, lag(qtd, 7) OVER w AS lag_7,
    CASE WHEN lag(qtd, 6) OVER w IS NOT NULL THEN avg(qtd) OVER (w ROWS 6 PRECEDING) END AS media_7d,
    month(data)::INT AS mes, (isodow(data) - 1)::INT AS dia_semana,
    lead(qtd, 1) OVER w AS alvo_d1, lead(qtd, 7) OVER w AS alvo_d7
FROM counted
WINDOW w AS (PARTITION BY regime ORDER BY data)
