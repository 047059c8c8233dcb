-- Real and predicted hours per incident, and the time range of each.
SELECT numero, duracao / 3600 AS real_h, duracao_prevista / 3600 AS previsto_h,
    len([cut FOR cut IN [900, 3600, 14400, 43200, 86400, 259200] IF duracao >= cut]) AS real_range,
    len([cut FOR cut IN [900, 3600, 14400, 43200, 86400, 259200] IF duracao_prevista >= cut]) AS predicted_range
FROM incidents JOIN current_rows(duration_log) USING (numero)
WHERE duracao >= 0 AND duracao_prevista >= 0 AND isfinite(duracao_prevista)
