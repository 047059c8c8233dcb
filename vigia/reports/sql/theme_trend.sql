WITH recent AS (
    SELECT tema, data FROM themed_rows WHERE data BETWEEN '2025-11-10' AND '2025-12-09'
), counted AS (
    SELECT tema, count(*) FILTER (data = '2025-12-09') AS no_dia, count(*) FILTER (data < '2025-12-09') AS total,
        (SELECT greatest(count(DISTINCT data), 1) FROM recent WHERE data < '2025-12-09') AS n,
        count(*) FILTER (data >= '2025-12-03') / 7 AS ultimos_7,
        count(*) FILTER (data BETWEEN '2025-11-12' AND '2025-12-02') / 21 AS anteriores_21
    FROM recent GROUP BY tema
)
SELECT tema, no_dia, total / n AS media,
    CASE WHEN no_dia * n <= total THEN 'verde'
         WHEN (no_dia - 1) * n < total OR 4 * no_dia * n <= 5 * total THEN 'amarelo' ELSE 'vermelho' END AS cor,
    ultimos_7, anteriores_21, 100 * (ultimos_7 / nullif(anteriores_21, 0) - 1) AS crescimento_pct
FROM counted
