WITH themes AS (
    SELECT tema, count(descricao_resumida) AS titles, sum(count(descricao_resumida)) OVER () AS all_titles,
        count(*) AS volume, count(*) FILTER (data = '2025-12-09') AS no_dia,
        count(*) FILTER (data < '2025-12-09')
            / nullif(count(DISTINCT data) FILTER (data < '2025-12-09'), 0) AS media_dia
    FROM themed_rows GROUP BY tema
), usage AS (
    SELECT tema, termo, count(*) AS uses, sum(count(*)) OVER (PARTITION BY termo) AS all_uses
    FROM distinct_title_terms(themed_rows) GROUP BY tema, termo
), named AS (
    SELECT tema, array_to_string(coalesce(
        list(termo ORDER BY uses * all_titles - all_uses * titles DESC, termo)
            FILTER (uses >= 2 AND 20 * uses >= titles),
        list(termo ORDER BY uses DESC, termo) FILTER (termo IS NOT NULL),
        ['Cluster ' || tema])[:3], ' · ') AS words
    FROM themes LEFT JOIN usage USING (tema) GROUP BY tema
)
SELECT tema,
    CASE WHEN count(*) OVER (PARTITION BY words) > 1 THEN format('{} (c{})', words, tema) ELSE words END AS rotulo,
    volume, no_dia, media_dia, 100 * (no_dia / media_dia - 1) AS tendencia_pct
FROM themes JOIN named USING (tema)
