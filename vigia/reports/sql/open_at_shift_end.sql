-- Each incident once for every shift of its opening day that hands it over.
WITH shifts AS (
    SELECT * EXCLUDE (turno), unnest(['Madrugada', 'Manhã', 'Tarde', 'Noite']) AS turno,
        data + to_hours(unnest([6, 12, 18, 24])) AS shift_end
    FROM dashboard_rows
)
SELECT data, turno, numero, grupo_designado, aberto < shift_end - INTERVAL 6 HOUR AS herdado,
    (epoch_us(shift_end) - epoch_us(aberto)) / 3.6e9 AS idade_h, 100 * idade_h / limite_h AS prazo_pct,
    CASE WHEN prazo_pct >= 100 THEN 'Prazo estourado' WHEN prazo_pct >= 75 THEN '≥75% do prazo'
         WHEN prazo_pct < 75 THEN 'Dentro do prazo' ELSE 'Sem prazo definido' END AS situacao
FROM shifts
WHERE shift_end > aberto AND (resolvido IS NULL OR resolvido > shift_end)
