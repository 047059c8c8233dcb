WITH changes AS (
    SELECT f.* EXCLUDE (seq, atualizado_em, extraido_em), f.atualizado_em AS dt_carga,
        CASE WHEN i.numero IS NULL THEN 'inserido' ELSE 'atualizado' END AS acao
    FROM newest_versions f LEFT JOIN incidents i ON i.numero = f.numero
    WHERE i.numero IS NULL OR f.atualizado_em > i.dt_carga
)
SELECT * FROM changes
UNION ALL BY NAME
SELECT *, 'mantido' AS acao FROM incidents WHERE numero NOT IN (SELECT numero FROM changes)
