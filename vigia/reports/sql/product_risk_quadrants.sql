WITH products AS (
    SELECT trim(produto, ' ') AS produto, count(*) AS incidentes, count(p) AS pontuados,
           round(100 * avg(p), 6) AS risco_medio_pct
    FROM silver_incidents LEFT JOIN valid_scores USING (numero)
    WHERE lower(trim(produto, ' ')) NOT IN ('', 'nan', 'none', '<na>', 'null', '-', 'sem_produto', 'sem produto',
                                            'sem_grupo', 'nao informado', 'não informado')
    GROUP BY 1 HAVING pontuados > 0),
placed AS (
    SELECT *, incidentes > median(incidentes) OVER () AS busy,
           risco_medio_pct > median(risco_medio_pct) OVER () AS risky
    FROM products)
SELECT produto, incidentes, pontuados, risco_medio_pct,
       CASE WHEN busy AND risky THEN 'Priorizar' WHEN risky THEN 'Vigiar'
            WHEN busy THEN 'Automatizar' ELSE 'Manter' END AS quadrante
FROM placed
