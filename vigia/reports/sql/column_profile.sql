WITH raw AS (
    SELECT 'incidents' AS tabela, * EXCLUDE (dt_carga) FROM incidents
    UNION ALL BY NAME SELECT 'incident_feed' AS tabela, * EXCLUDE (seq, atualizado_em, extraido_em) FROM incident_feed
), sizes AS (
    SELECT tabela, count(*) AS n, count(*) - count(DISTINCT raw) AS repeated FROM raw GROUP BY tabela
), padded AS (
    -- A row of nulls per table adds no value, but lists the columns of an empty one.
    SELECT * FROM raw UNION ALL BY NAME SELECT unnest(['incidents', 'incident_feed']) AS tabela
), cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM padded)
    UNPIVOT INCLUDE NULLS (cell FOR coluna IN (COLUMNS(* EXCLUDE (tabela))))
)
SELECT tabela, coluna, coalesce(n, 0) AS linhas, coalesce(repeated, 0) AS repetidas,
    coalesce(n, 0) - count(cell) AS nulos, 100 * (n - count(cell)) / n AS nulos_pct, count(DISTINCT cell) AS distintos
FROM cells LEFT JOIN sizes USING (tabela)
GROUP BY tabela, coluna, n, repeated
