WITH counted AS (
    SELECT data, turno, grupo_designado, count(*) AS incidentes FROM dashboard_rows WHERE data IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT *,
        (SELECT coalesce(sum(incidentes), 0) FROM counted e
         WHERE e.turno = c.turno AND e.grupo_designado = c.grupo_designado AND e.data < c.data) AS total,
        (SELECT greatest(count(DISTINCT data), 1) FROM counted e WHERE e.turno = c.turno AND e.data < c.data) AS n
    FROM counted c
    WHERE grupo_designado IS NOT NULL
)
SELECT * EXCLUDE (total, n), total / n AS media, incidentes - total / n AS desvio,
    CASE WHEN incidentes * n <= total THEN 'verde'
         WHEN (incidentes - 1) * n < total OR 4 * incidentes * n <= 5 * total THEN 'amarelo' ELSE 'vermelho' END AS cor
FROM compared
QUALIFY row_number() OVER (PARTITION BY data, turno ORDER BY incidentes DESC, grupo_designado) <= 10
