WITH errors AS (
    SELECT *, 100 * abs(previsto - "real") / nullif("real", 0) AS e
    FROM forecast_vs_actual WHERE previsto IS NOT NULL AND "real" IS NOT NULL
), measured (modelo, n, valor) AS (
    SELECT 'volume_d1', count(*), avg(e) FROM errors WHERE tipo = 'total' AND horizonte = 'D+1'
    UNION ALL SELECT 'volume_d7', count(*), avg(e) FROM errors WHERE tipo = 'total' AND horizonte = 'D+7'
    UNION ALL SELECT 'turno', count(*), avg(e) FROM errors WHERE tipo = 'turno'
    UNION ALL SELECT 'regime', count(mape), median(mape)
        FROM volume_forecast_accuracy WHERE tipo = 'regime' AND dia_semana = -1
    UNION ALL SELECT 'risco', vp + fp + fn + vn, auc FROM risk_score_metrics WHERE limiar_pct = 30
    UNION ALL SELECT 'duracao', count(*), 100 * sum((abs(predicted_range - real_range) <= 1)::INT) / count(*)
        FROM predicted_duration_pairs
)
SELECT *, CASE
    WHEN valor IS NULL THEN 'cinza'
    WHEN modelo = 'risco' THEN CASE WHEN valor >= 0.8 THEN 'verde' WHEN valor >= 0.7 THEN 'amarelo' ELSE 'vermelho' END
    WHEN modelo = 'duracao' THEN CASE WHEN valor >= 80 THEN 'verde' WHEN valor >= 60 THEN 'amarelo' ELSE 'vermelho' END
    WHEN valor < 10 THEN 'verde' WHEN valor < 20 THEN 'amarelo' ELSE 'vermelho' END AS cor
FROM measured
