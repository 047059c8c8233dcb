WITH clean AS (
    SELECT * FROM row_rule_checks(bronze_csv_load)
    QUALIFY numero IS NOT NULL AND seq = max(seq) OVER (PARTITION BY numero)
        AND len([c FOR c IN checks IF c.broken]) = 0
), sizes AS (
    SELECT (SELECT count(*) FROM incident_csv WHERE linha <> 1) AS records,
        (SELECT count(*) FROM bronze_csv_load) AS bronze,
        count(*) AS silver, coalesce(sum(kpi_violado), 0)::BIGINT AS late,
        count(DISTINCT (grupo_designado, aberto::DATE)) AS team_days,
        count(DISTINCT (prioridade, aberto::DATE)) AS priority_days,
        count(DISTINCT aberto::DATE) AS all_days
    FROM clean
)
SELECT 'silver' AS tabela, silver AS linhas, silver AS incidentes, late AS violacoes FROM sizes
UNION ALL SELECT 'bronze', bronze, NULL, NULL FROM sizes
UNION ALL SELECT 'rejeitados', records - bronze, NULL, NULL FROM sizes
UNION ALL SELECT 'quarentena', bronze - silver, NULL, NULL FROM sizes
UNION ALL SELECT 'kpi_por_equipe', team_days, silver, late FROM sizes
UNION ALL SELECT 'kpi_por_prioridade', priority_days, silver, late FROM sizes
UNION ALL SELECT 'incidentes_diarios', all_days, silver, late FROM sizes
