WITH pairs AS (
    SELECT *, previsto - "real" AS e, "real" AS r, unnest([-1, isodow(data_alvo) - 1])::INT AS dia_semana
    FROM forecast_vs_actual
    WHERE previsto IS NOT NULL AND "real" IS NOT NULL
)
SELECT tipo, serie, horizonte, dia_semana, count(*) AS n, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse, avg(e) AS vies,
    avg(100 * abs(e) / nullif(r, 0)) AS mape,
    CASE WHEN max(r) > 0 THEN 100 * count(*) FILTER (r > 0 AND 10 * abs(e) <= r) / count(*) END AS dentro10,
    CASE WHEN min(r) < max(r) THEN 1 - sum(e * e) / (count(*) * var_pop(r)) END AS r2
FROM pairs
GROUP BY ALL
