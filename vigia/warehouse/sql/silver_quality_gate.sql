SELECT *, bool_and(violacoes = 0) OVER (PARTITION BY fonte) AS aprovado
FROM (
    SELECT 'incidents' AS fonte, * FROM rule_violations(incidents)
    UNION ALL
    SELECT 'incident_csv', * FROM rule_violations(bronze_csv_load)
)
