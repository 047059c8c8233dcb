WITH features AS (
    SELECT target_d1, target_d7,
           unnest(['qtd', 'tem_am', 'lag_1', 'lag_2', 'lag_7', 'lag_14', 'lag_30', 'media_3d', 'media_7d', 'media_14d',
                   'media_30d', 'std_7d', 'trend_7_30', 'variacao_1d', 'variacao_7d', 'mes', 'dia_semana']) AS atributo,
           unnest([qtd, tem_am, lag_1, lag_2, lag_7, lag_14, lag_30, media_3d, media_7d, media_14d,
                   media_30d, std_7d, trend_7_30, variacao_1d, variacao_7d, mes, dia_semana]) AS x
    FROM daily_series_features WHERE conjunto = 'treino'),
pairs AS (SELECT unnest(['D+1', 'D+7']) AS horizonte, unnest([target_d1, target_d7]) AS y, atributo, x FROM features)
SELECT horizonte, atributo, count(*) AS dias, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlacao
FROM pairs
GROUP BY horizonte, atributo
