WITH handed AS (
    SELECT numero, grupo_designado <> lag(grupo_designado) OVER (PARTITION BY numero ORDER BY seq) AS moved
    FROM incident_feed WHERE grupo_designado IS NOT NULL
), timed AS (
    SELECT (SELECT count(*) FROM handed h WHERE h.numero = v.numero AND moved) AS trocas,
        (epoch_us(coalesce(resolvido, encerrado)) - epoch_us(aberto)) / 3600e6 AS elapsed,
        CASE WHEN status IN ('Encerrado', 'Encerrado Automaticamente') AND elapsed > 0 AND elapsed <= 720
             THEN elapsed END AS horas
    FROM newest_versions v
)
SELECT trocas, count(*) AS incidentes, 100 * count(*) / sum(count(*)) OVER () AS pct, count(horas) AS resolvidos,
    avg(horas) AS media_h, median(horas) AS mediana_h,
    (avg(horas) - (SELECT avg(horas) FROM timed WHERE trocas = 0)) / nullif(trocas, 0) AS custo_por_troca_h
FROM timed GROUP BY trocas
