WITH stacked AS (
    SELECT * FROM (
        SELECT numero, tema, unnest(['prio', 'equipe', 'regime', 'hora']) AS dimensao,
            unnest([prio, grupo_designado, regime, strftime(aberto, '%H')]) AS valor
        FROM themed_rows LEFT JOIN current_rows(regime_labels) USING (numero)
    ) WHERE valor IS NOT NULL
), options AS (
    SELECT dimensao, valor FROM stacked UNION SELECT 'hora', printf('%02d', unnest(range(24)))
)
SELECT tema, dimensao, valor, count(numero) AS incidentes,
    100 * count(numero) / sum(count(numero)) OVER (PARTITION BY tema, dimensao) AS pct
FROM (SELECT DISTINCT tema, dimensao FROM stacked) JOIN options USING (dimensao)
LEFT JOIN stacked USING (tema, dimensao, valor)
GROUP BY tema, dimensao, valor
