WITH shifts AS (
    SELECT data, unnest(['Madrugada', 'Manhã', 'Tarde', 'Noite']) AS turno, unnest([0, 1, 2, 3]) AS ordem
    FROM (SELECT DISTINCT data FROM dashboard_rows WHERE data IS NOT NULL)
)
SELECT data, turno, ordem, count(*) FILTER (prio = 'P1') AS p1, count(*) FILTER (prio = 'P2') AS p2,
    count(*) FILTER (prio = 'P3') AS p3, count(*) FILTER (prio = 'P4') AS p4, count(*) FILTER (prio = 'P5') AS p5,
    count(*) FILTER (prio NOT IN ('P1', 'P2', 'P3', 'P4', 'P5')) AS outras
FROM shifts LEFT JOIN dashboard_rows USING (data, turno)
GROUP BY ALL
