WITH eligible AS (
    SELECT aberto::DATE AS data, kpi_violado FROM silver_incidents WHERE entrou_kpi = 'SIM' AND aberto IS NOT NULL
), daily AS (
    SELECT data, count(kpi_violado) AS elegiveis, count(*) FILTER (kpi_violado = 1) AS violacoes
    FROM (SELECT unnest(generate_series(min(data), max(data), INTERVAL 1 DAY))::DATE AS data FROM eligible)
    LEFT JOIN eligible USING (data)
    GROUP BY data
), burning AS (
    SELECT *, coalesce(20 * violacoes / nullif(elegiveis, 0), 0) AS burn FROM daily
)
SELECT *, CASE WHEN burn < 1 THEN 'verde' WHEN burn < 2 THEN 'amarelo' ELSE 'vermelho' END AS cor,
    2000 * sum(violacoes) OVER so_far / nullif(sum(elegiveis) OVER so_far, 0) AS consumo_mes_pct,
    (count(*) FILTER (burn >= 2) OVER (ORDER BY data ROWS 29 PRECEDING))::INT AS dias_ruins_30
FROM burning
WINDOW so_far AS (PARTITION BY year(data), month(data) ORDER BY data)
