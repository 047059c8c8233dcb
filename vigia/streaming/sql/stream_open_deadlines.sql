WITH ages AS (
    SELECT *, (epoch_us((SELECT max(atualizado_em) FROM incident_feed)) - epoch_us(aberto)) / 3.6e9 AS idade_h
    FROM newest_versions
    WHERE resolvido IS NULL AND encerrado IS NULL
)
SELECT numero, prioridade, grupo_designado, idade_h,
    100 * idade_h / CASE prioridade WHEN '1 - Crítica' THEN 4 WHEN '2 - Alta' THEN 4 WHEN '3 - Média' THEN 12
        WHEN '4 - Baixa' THEN 24 WHEN '5 - Muito Baixa' THEN 96 END AS prazo_pct,
    CASE WHEN prazo_pct >= 100 THEN 'Prazo estourado' WHEN prazo_pct >= 75 THEN '≥75% do prazo'
         WHEN prazo_pct < 75 THEN 'Dentro do prazo' ELSE 'Sem prazo definido' END AS situacao
FROM ages
WHERE idade_h >= 0
