WITH stacked AS (
    SELECT * FROM (
        SELECT numero, prio, date_trunc('month', aberto)::DATE AS mes,
            unnest(['equipe', 'tema', 'produto', 'categoria']) AS dimensao,
            unnest([grupo_designado, tema::VARCHAR, produto, categoria]) AS valor
        FROM dashboard_rows LEFT JOIN current_rows(theme_labels) USING (numero)
    ) WHERE mes IS NOT NULL AND valor IS NOT NULL AND (dimensao IN ('equipe', 'tema') OR prio IN ('P2', 'P3'))
), shown AS (
    SELECT dimensao, valor FROM stacked GROUP BY dimensao, valor
    QUALIFY dimensao IN ('equipe', 'tema')
        OR row_number() OVER (PARTITION BY dimensao ORDER BY count(*) DESC, valor) <= 6
), counted AS (
    SELECT dimensao, valor, mes, count(numero) AS incidentes
    FROM shown JOIN (SELECT DISTINCT dimensao, mes FROM stacked JOIN shown USING (dimensao, valor)) USING (dimensao)
    LEFT JOIN stacked USING (dimensao, valor, mes)
    GROUP BY ALL
)
SELECT *, CASE WHEN count(*) OVER earlier = 3 THEN avg(incidentes) OVER earlier END AS media_anterior,
    100 * (incidentes / nullif(media_anterior, 0) - 1) AS variacao_pct
FROM counted
WINDOW earlier AS (PARTITION BY dimensao, valor ORDER BY mes ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
