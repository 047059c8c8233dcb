WITH scored AS (
    SELECT * FROM dashboard_rows LEFT JOIN valid_scores USING (numero) WHERE data IS NOT NULL
), shifts AS (
    SELECT data, turno, count(*) AS registrados, count(*) FILTER (100 * p > 75) AS risco_alto FROM scored GROUP BY ALL
), teams AS (
    SELECT data, turno, grupo_designado AS equipe FROM scored WHERE grupo_designado IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY data, turno ORDER BY count(*) DESC, grupo_designado) = 1
), products AS (
    SELECT data, turno, produto FROM scored WHERE p IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY data, turno ORDER BY round(avg(100 * p), 6) DESC, produto) = 1
), figures AS (
    SELECT data, turno, registrados, previsto,
        CASE WHEN coalesce(previsto, 0) = 0 THEN 'sem previsão'
             WHEN abs(registrados - previsto) <= 5 OR 10 * abs(registrados - previsto) <= previsto THEN 'dentro'
             WHEN registrados > previsto THEN 'acima' ELSE 'abaixo' END AS veredito,
        avg(registrados) OVER (PARTITION BY turno ORDER BY data ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            AS media_historica,
        risco_alto, equipe, produto, coalesce(n, 0) AS passam
    FROM shifts LEFT JOIN teams USING (data, turno) LEFT JOIN products USING (data, turno)
    LEFT JOIN (SELECT data, turno, count(*) AS n FROM open_at_shift_end GROUP BY ALL) USING (data, turno)
    LEFT JOIN logged_forecasts ON tipo = 'turno' AND serie = turno AND horizonte = 'D+1' AND data_alvo = data
)
SELECT *, concat_ws(' ',
    format('Turno {} de {}: {} incidente(s) registrado(s),', turno, strftime(data, '%d/%m/%Y'), registrados),
    CASE WHEN veredito = 'sem previsão' THEN 'sem previsão.'
         ELSE format('{} do previsto ({}).', veredito, previsto) END,
    'Média histórica do turno: ' || translate(format('{:,.1f}', media_historica), ',.', '.,') || '.',
    'Incidentes com risco alto: ' || risco_alto || '.',
    'Equipe mais acionada: ' || equipe || '.',
    'Produto de maior risco: ' || produto || '.',
    'Passam em aberto para o próximo turno: ' || passam || '.') AS resumo
FROM figures
