SELECT prio, count(*) AS n, 100 * avg((horas <= limite_h)::INT) AS pct_no_prazo,
    100 * avg((horas > limite_h AND horas <= 2 * limite_h)::INT) AS pct_ate_2x,
    100 * avg((horas > 2 * limite_h)::INT) AS pct_acima_2x
FROM dashboard_rows
WHERE resolution AND limite_h IS NOT NULL AND resolvido::DATE BETWEEN '2025-11-10' AND '2025-12-09'
GROUP BY prio
