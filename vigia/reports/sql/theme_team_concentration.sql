WITH teams AS (
    SELECT tema, grupo_designado, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY tema) AS fraction
    FROM themed_rows WHERE grupo_designado IS NOT NULL
    GROUP BY tema, grupo_designado)
SELECT tema, sum(n)::BIGINT AS incidentes, count(*) AS equipes,
       first(grupo_designado ORDER BY n DESC, grupo_designado) AS equipe_lider,
       100 * max(fraction) AS lider_pct, 1 / sum(fraction * fraction) AS equipes_efetivas
FROM teams
GROUP BY tema
