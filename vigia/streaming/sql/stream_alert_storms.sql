WITH openings AS (
    SELECT item, aberto, count(DISTINCT numero) AS n FROM asset_openings(incident_feed) GROUP BY ALL
), marked AS (
    SELECT *,
        coalesce(aberto > lag(aberto) OVER (PARTITION BY item ORDER BY aberto) + INTERVAL 30 MINUTE, true) AS starts
    FROM openings
)
SELECT item, min(aberto) AS inicio, max(aberto) AS fim, sum(n)::BIGINT AS aberturas
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY item ORDER BY aberto) AS storm FROM marked)
GROUP BY item, storm
