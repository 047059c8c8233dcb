-- The violations of every quality rule after the silver rules.
SELECT 'vazia' AS regra, (count(*) = 0)::BIGINT AS violacoes FROM input_rows
UNION ALL
SELECT 'duplicados', count(*) FROM (SELECT numero FROM input_rows GROUP BY numero HAVING count(*) > 1)
UNION ALL
SELECT c.regra, count(*) FILTER (c.broken AND counts)
FROM (
    SELECT unnest(checks) AS c, true AS counts FROM row_rule_checks(input_rows)
    UNION ALL
    SELECT unnest(checks), false FROM row_rule_checks(blank_incident)
)
GROUP BY c.regra
