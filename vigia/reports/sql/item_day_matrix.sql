WITH recent AS (
    SELECT item, aberto::DATE AS data, numero FROM asset_openings(incidents)
    WHERE aberto::DATE BETWEEN '2025-11-26' AND '2025-12-09'
), worst AS (
    SELECT item, (row_number() OVER (ORDER BY count(*) DESC, item))::INT AS posicao
    FROM recent GROUP BY item QUALIFY posicao <= 8
)
SELECT item, data, posicao, count(numero) AS incidentes
FROM (SELECT *, DATE '2025-11-26' + unnest(range(14))::INT AS data FROM worst) LEFT JOIN recent USING (item, data)
GROUP BY ALL
