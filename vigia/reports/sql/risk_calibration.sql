SELECT CASE WHEN p <= 0.1 THEN '0-10%' WHEN p <= 0.25 THEN '10-25%' WHEN p <= 0.5 THEN '25-50%'
            WHEN p <= 0.75 THEN '50-75%' WHEN p <= 0.9 THEN '75-90%' ELSE '90-100%' END AS faixa,
    count(*) AS n, sum(y)::BIGINT AS violacoes, 100 * avg(y) AS taxa_pct, 100 * avg(p) AS previsto_pct
FROM scored_outcomes
GROUP BY faixa
