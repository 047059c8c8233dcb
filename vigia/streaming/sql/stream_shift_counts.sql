SELECT time_bucket(INTERVAL 6 HOUR, aberto) AS inicio,
    ['Madrugada', 'Manhã', 'Tarde', 'Noite'][hour(aberto) // 6 + 1] AS turno, count(DISTINCT numero) AS incidentes
FROM incident_feed
WHERE aberto IS NOT NULL
GROUP BY 1, 2
