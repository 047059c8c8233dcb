SELECT grupo_designado, count(*) AS tratados, count(*) FILTER (relapse) AS recaidas,
    100 * recaidas / tratados AS recaida_pct,
    CASE WHEN recaida_pct < 10 THEN 'verde' WHEN recaida_pct < 25 THEN 'amarelo' ELSE 'vermelho' END AS cor
FROM recent_relapses
WHERE resolvido IS NOT NULL AND status IS DISTINCT FROM 'Sem Intervenção' AND grupo_designado IS NOT NULL
GROUP BY grupo_designado
HAVING count(*) >= 10
