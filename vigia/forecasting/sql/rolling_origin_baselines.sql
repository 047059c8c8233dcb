WITH guesses AS (
    SELECT regime, horizonte, data, lag_7, target, unnest([1, 2, 3]) AS listed,
        unnest(['Naive_hoje', 'Naive_lag_1', 'Naive_media_7d']) AS candidato, unnest([qtd, lag_1, media_7d]) AS guess
    FROM (SELECT *, unnest(['D+1', 'D+7']) AS horizonte, unnest([alvo_d1, alvo_d7]) AS target
          FROM regime_series_features)
), usable AS (
    SELECT *, abs(guess - target) AS e, row_number() OVER (w ORDER BY data) AS i, 4 * count(*) OVER w // 5 AS t
    FROM guesses WHERE lag_7 IS NOT NULL AND target IS NOT NULL
    WINDOW w AS (PARTITION BY regime, horizonte, candidato)
), validated AS (
    SELECT regime, horizonte, candidato, count(*)::INT AS dobras, avg(mae) AS mae_validacao
    FROM (
        SELECT regime, horizonte, candidato, k, avg(e) AS mae FROM usable, range(1, 5) AS folds (k)
        WHERE t - 30 * k >= 60 AND i - (t - 30 * k) BETWEEN 1 AND 30 GROUP BY ALL
    ) GROUP BY ALL
)
SELECT validated.*, mae_teste,
    row_number() OVER (PARTITION BY regime, horizonte ORDER BY round(mae_validacao, 9), listed) = 1 AS escolhido,
    guess AS projecao
FROM validated
JOIN (SELECT regime, horizonte, candidato, avg(e) AS mae_teste FROM usable WHERE i > t GROUP BY ALL)
    USING (regime, horizonte, candidato)
JOIN (SELECT * FROM guesses WHERE data = (SELECT max(data) FROM guesses)) USING (regime, horizonte, candidato)
