WITH figures AS (
    SELECT tema, coalesce(any_value(nome), 'Tema ' || tema) AS nome, coalesce(any_value(saturacao), false) AS saturacao,
        count(*) AS incidentes, 100 * count(*) FILTER (prioridade = '2 - Alta') / count(*) AS pct_p2,
        100 * avg(tem_pai) AS pct_com_pai, coalesce(median(horas), 0) AS mediana_h,
        incidentes * mediana_h AS horas_estimadas, count(*) FILTER (entrou_kpi = 'SIM') AS elegiveis,
        CASE WHEN elegiveis >= 10 THEN 100 * avg(kpi_violado) FILTER (entrou_kpi = 'SIM') END AS violacao_pct
    FROM themed_rows LEFT JOIN theme_names USING (tema)
    GROUP BY tema
)
SELECT *, incidentes > median(incidentes) OVER () AS muito_volume, pct_p2 > median(pct_p2) OVER () AS muito_risco
FROM figures
