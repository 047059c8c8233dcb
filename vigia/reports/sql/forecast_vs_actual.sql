WITH counted AS (
    SELECT 'total' AS tipo, 'total' AS serie, data AS data_alvo, count(*) AS n FROM dashboard_rows GROUP BY data
    UNION ALL SELECT 'turno', turno, data, count(*) FROM dashboard_rows GROUP BY turno, data
    UNION ALL SELECT 'regime', regime, data, count(*) FROM regime_rows GROUP BY regime, data
)
SELECT f.*, CASE WHEN data_alvo <= (SELECT max(aberto)::DATE FROM incidents) THEN coalesce(n, 0) END AS "real"
FROM logged_forecasts f LEFT JOIN counted USING (tipo, serie, data_alvo)
