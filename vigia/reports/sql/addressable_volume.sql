WITH counted AS (
    SELECT count(*) AS total, count(*) FILTER (saturacao) AS saturated, count(incidente_pai) AS children,
        count(incidente_pai) FILTER (saturacao) AS in_both
    FROM themed_rows LEFT JOIN theme_names USING (tema)
)
SELECT etapa, incidentes, 100 * incidentes / nullif(total, 0) AS pct
FROM (
    SELECT total, unnest(['total', 'saturacao', 'duplicados', 'restante', 'ambos']) AS etapa,
        unnest([total, saturated, children, total - saturated - children, in_both]) AS incidentes
    FROM counted
)
