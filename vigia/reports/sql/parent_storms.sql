WITH children AS (
    SELECT trim(incidente_pai, ' ') AS pai FROM incidents
    WHERE aberto::DATE BETWEEN '2025-11-10' AND '2025-12-09' AND pai <> numero
        AND lower(pai) NOT IN ('', 'nan', 'none', '<na>', 'null', '-', 'sem_produto', 'sem produto', 'sem_grupo',
            'nao informado', 'não informado')
), largest AS (
    SELECT pai, (row_number() OVER (ORDER BY count(*) DESC, pai))::INT AS posicao, count(*) AS filhos
    FROM children GROUP BY pai QUALIFY posicao <= 10
)
SELECT largest.*, numero IS NOT NULL AS conhecido, aberto AS aberto_pai, grupo_designado AS grupo_pai
FROM largest LEFT JOIN incidents ON numero = pai
