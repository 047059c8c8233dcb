WITH openings AS (SELECT DISTINCT numero, aberto FROM incident_feed WHERE aberto IS NOT NULL)
SELECT inicio, inicio + INTERVAL 1 HOUR AS fim, count(*) AS aberturas
FROM (SELECT time_bucket(INTERVAL 15 MINUTE, aberto) - to_minutes(unnest([0, 15, 30, 45])) AS inicio FROM openings)
GROUP BY inicio
