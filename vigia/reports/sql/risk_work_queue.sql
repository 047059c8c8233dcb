SELECT numero, row_number() OVER (ORDER BY p DESC, numero) AS posicao, 100 * p AS pct,
    CASE WHEN p >= 0.9 THEN 'Crítico' WHEN p >= 0.75 THEN 'Alto' WHEN p >= 0.6 THEN 'Médio' ELSE 'Baixo' END AS faixa,
    prio, grupo_designado, produto, aberto, turno
FROM valid_scores LEFT JOIN dashboard_rows USING (numero)
