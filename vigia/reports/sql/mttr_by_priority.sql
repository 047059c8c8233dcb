WITH periods AS (
    SELECT data, unnest([1, 7]) AS dias
    FROM (SELECT DISTINCT resolvido::DATE AS data FROM dashboard_rows WHERE resolution)
), closed AS (
    SELECT resolvido::DATE AS resolved_on, CASE WHEN resolution THEN horas END AS h,
        unnest(['Todas', CASE WHEN limite_h IS NOT NULL THEN prio END]) AS prio
    FROM dashboard_rows WHERE timed
)
SELECT data, dias, prio, count(h) AS n, avg(h) AS media_h, median(h) AS mediana_h, quantile_cont(h, 0.9) AS p90_h,
    round(avg(h), 10) > 48 AS acima_da_meta, count(*) - count(h) AS descartados
FROM periods JOIN closed ON resolved_on <= data AND resolved_on > data - dias
WHERE prio IS NOT NULL
GROUP BY ALL
HAVING count(h) > 0
