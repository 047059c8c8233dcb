WITH repeats AS (
    SELECT tema, CASE WHEN count(*) >= 10 THEN 100 * count(*) FILTER (again) / count(*) END AS repeticao_pct
    FROM (
        SELECT tema,
            aberto <= lag(aberto) OVER (PARTITION BY item, tema ORDER BY aberto, numero) + INTERVAL 168 HOUR AS again
        FROM asset_openings(themed_rows) WHERE data BETWEEN '2025-11-10' AND '2025-12-09'
    ) GROUP BY tema
), figures AS (
    SELECT tema, count(*) AS incidentes,
        CASE WHEN count(*) FILTER (entrou_kpi = 'SIM') >= 10
             THEN 100 * sum(kpi_violado) FILTER (entrou_kpi = 'SIM') / count(*) FILTER (entrou_kpi = 'SIM') END
            AS violacao_pct,
        any_value(repeticao_pct) AS repeticao_pct, 100 * sum(tem_pai) / count(*) AS pct_com_pai,
        coalesce(any_value(saturacao), false) AS saturacao,
        100 * count(*) FILTER (prio IN ('P1', 'P2')) / count(*) AS p12_pct,
        any_value(crescimento_pct) AS crescimento_pct
    FROM themed_rows JOIN theme_trend USING (tema) LEFT JOIN theme_names USING (tema) LEFT JOIN repeats USING (tema)
    WHERE data BETWEEN '2025-11-10' AND '2025-12-09'
    GROUP BY tema
), judged AS (
    SELECT * EXCLUDE (middle), [r FOR r IN [
        {name: 'ola', points: 3, fires: violacao_pct > 10},
        {name: 'causa_raiz', points: 3, fires: repeticao_pct > 60},
        {name: 'agrupar', points: 2, fires: pct_com_pai > 30},
        {name: 'capacidade', points: 2, fires: saturacao},
        {name: 'escalonar', points: 2, fires: p12_pct > 20},
        {name: 'em_alta', points: 2, fires: round(crescimento_pct, 9) > 50},
        {name: 'suprimir', points: 1, fires: incidentes > middle AND p12_pct < 5}] IF r.fires] AS fired
    FROM (SELECT *, median(incidentes) OVER () AS middle FROM figures)
)
SELECT * EXCLUDE (fired), CASE WHEN score >= 5 THEN 'Alta' WHEN score >= 3 THEN 'Média' ELSE 'Baixa' END AS prioridade,
    [r.name FOR r IN fired] AS acoes
FROM (SELECT *, coalesce(list_sum([r.points FOR r IN fired]), 0)::INT AS score FROM judged)
