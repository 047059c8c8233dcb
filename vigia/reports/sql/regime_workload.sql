WITH recent AS (
    SELECT * FROM regime_rows WHERE data BETWEEN '2025-11-10' AND '2025-12-09'
), stacked AS (
    SELECT numero, regime, unnest(['dia', 'hora', 'equipe']) AS visao,
        unnest([data::VARCHAR, CASE WHEN data = '2025-12-09' THEN strftime(aberto, '%H') END, grupo_designado])
            AS rotulo
    FROM recent
), shown (visao, rotulo) AS (
    SELECT 'dia', (DATE '2025-11-10' + unnest(range(30))::INT)::VARCHAR
    UNION ALL SELECT 'hora', printf('%02d', unnest(range(24)))
    UNION ALL (
        SELECT 'equipe', grupo_designado FROM recent WHERE grupo_designado IS NOT NULL
        GROUP BY grupo_designado ORDER BY count(*) DESC, grupo_designado LIMIT 10
    )
), counted AS (
    SELECT visao, rotulo, regime, count(numero) AS incidentes
    FROM (SELECT * FROM shown, (SELECT DISTINCT regime FROM recent)) LEFT JOIN stacked USING (visao, rotulo, regime)
    GROUP BY ALL
)
SELECT *, (sum(CASE WHEN regexp_matches(lower(regime), 'ru[ií]do') THEN 0 ELSE incidentes END)
    OVER (PARTITION BY visao, rotulo))::BIGINT AS fora_do_ruido
FROM counted
