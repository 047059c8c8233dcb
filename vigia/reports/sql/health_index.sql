WITH totals AS (
    SELECT periodo, count(numero) AS n, 100 * avg(1 - kpi_violado) FILTER (entrou_kpi = 'SIM') AS in_time,
        avg(horas) FILTER (resolution) AS mean_hours
    FROM (SELECT unnest(['dia', 'historico']) AS periodo)
    LEFT JOIN dashboard_rows
        ON periodo = CASE WHEN data = '2025-12-09' THEN 'dia' WHEN data < '2025-12-09' THEN 'historico' END
    GROUP BY periodo
), context AS (
    SELECT (SELECT 100 * nullif(previsto, 0) / abertos FROM operations_day_cards WHERE data = '2025-12-09') AS expected,
        (SELECT coalesce(avg(100 * p), 40) FROM valid_scores) AS r
)
SELECT periodo, coalesce(in_time, 0) AS sla,
    CASE WHEN n = 0 THEN 0 WHEN mean_hours IS NULL THEN 100 ELSE least(100, 4800 / mean_hours) END AS mttr,
    CASE WHEN periodo = 'historico' THEN 75 WHEN expected IS NULL THEN 70 ELSE least(100, greatest(0, expected)) END
        AS volume,
    CASE WHEN n = 0 THEN 0 ELSE coalesce(in_time, 100) END AS violacoes,
    100 - CASE WHEN periodo = 'dia' THEN r ELSE 0.9 * r END AS risco,
    (sla + mttr + volume + violacoes + risco) / 5 AS eficiencia
FROM totals, context
