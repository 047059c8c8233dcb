WITH grouped AS (
    SELECT 'Todas' AS grupo, duracao FROM incidents WHERE duracao > 0
    UNION ALL
    SELECT prioridade, duracao FROM incidents
    WHERE duracao > 0 AND prioridade IN ('1 - Crítica', '2 - Alta', '3 - Média', '4 - Baixa', '5 - Muito Baixa')
), quantiles AS (
    SELECT grupo, quantile_cont(duracao::DOUBLE, [0.25, 0.5, 0.75, 0.9, 0.95, 0.99]) AS q,
        histogram(least(19, floor(ln(1 + duracao::DOUBLE)))::BIGINT) AS bins
    FROM grouped GROUP BY grupo
)
SELECT grupo, count(*) AS n, avg(duracao) AS media, stddev_samp(duracao) AS desvio, min(duracao) AS minimo,
    q[1] AS p25, q[2] AS p50, q[3] AS p75, q[4] AS p90, q[5] AS p95, q[6] AS p99, max(duracao) AS maximo,
    min(duracao) FILTER (duracao >= q[1] - 1.5 * (q[3] - q[1])) AS bigode_inf,
    max(duracao) FILTER (duracao <= q[3] + 1.5 * (q[3] - q[1])) AS bigode_sup, histograma
FROM grouped
JOIN (SELECT grupo, q, [coalesce(bins[i], 0)::BIGINT FOR i IN range(20)] AS histograma FROM quantiles) USING (grupo)
GROUP BY grupo, q, histograma
