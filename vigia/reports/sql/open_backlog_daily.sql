WITH tickets AS (
    SELECT aberto, if(resolvido < aberto, aberto, resolvido) AS done, aberto + to_hours(limite_h) AS due
    FROM dashboard_rows WHERE aberto IS NOT NULL),
days AS (
    SELECT unnest(generate_series(min(aberto)::DATE, max(aberto)::DATE, INTERVAL 1 DAY))::DATE AS data FROM tickets)
SELECT data,
       count(*) FILTER (aberto::DATE = data) AS abertos,
       count(*) FILTER (done::DATE = data) AS resolvidos,
       count(*) FILTER (done IS NULL OR done::DATE > data) AS em_aberto,
       count(*) FILTER ((done IS NULL OR done::DATE > data) AND due::DATE <= data) AS vencidos
FROM days JOIN tickets ON aberto::DATE <= data
GROUP BY data
