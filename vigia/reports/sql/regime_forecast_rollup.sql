WITH sums AS (
    SELECT horizonte, data_alvo, sum(previsto)::BIGINT AS soma_prevista, sum("real")::BIGINT AS soma_real,
        coalesce(sum(previsto) FILTER (NOT regexp_matches(lower(serie), 'ru[ií]do')), 0)::BIGINT AS humano
    FROM forecast_vs_actual WHERE tipo = 'regime' GROUP BY ALL
)
SELECT sums.*, 100 * humano / nullif(soma_prevista, 0) AS humano_pct, previsto AS previsto_total,
    abs(soma_prevista - soma_real) AS erro_soma, abs(previsto - "real") AS erro_total,
    CASE WHEN erro_soma < erro_total THEN 'soma' WHEN erro_soma >= erro_total THEN 'total' END AS melhor
FROM sums LEFT JOIN (SELECT * FROM forecast_vs_actual WHERE tipo = 'total') USING (horizonte, data_alvo)
