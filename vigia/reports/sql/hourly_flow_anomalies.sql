WITH hourly AS (
    SELECT aberto::DATE AS data, hora::INT AS hora, count(*) FILTER (hour(aberto) = hora) AS abertos,
        count(*) FILTER (resolvido::DATE = aberto::DATE AND hour(resolvido) = hora) AS resolvidos
    FROM silver_incidents, range(24) AS clock (hora)
    WHERE aberto IS NOT NULL
    GROUP BY 1, 2
), queued AS (
    SELECT *, (sum(abertos - resolvidos) OVER (PARTITION BY data ORDER BY hora))::BIGINT AS fila FROM hourly
)
SELECT *, fila > 0 AND row_number() OVER (whole ORDER BY fila DESC, hora) = 1 AS pico,
    abertos > avg(abertos) OVER whole + 2 * stddev_samp(abertos) OVER whole + 1e-9 AS anomalia
FROM queued
WINDOW whole AS (PARTITION BY data)
