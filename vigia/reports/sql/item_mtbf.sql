WITH starts AS (
    SELECT item, aberto FROM asset_openings(incidents)
    WHERE aberto::DATE BETWEEN '2025-11-10' AND '2025-12-09'
    QUALIFY coalesce(aberto > lag(aberto) OVER (PARTITION BY item ORDER BY aberto) + INTERVAL 30 MINUTE, true)
), gaps AS (
    SELECT item, epoch_us(aberto) - epoch_us(lag(aberto) OVER (PARTITION BY item ORDER BY aberto)) AS gap FROM starts
)
SELECT item, count(*) AS episodios, median(gap) / 3.6e9 AS mtbf_h,
    CASE WHEN mtbf_h < 24 THEN 'vermelho' WHEN mtbf_h < 72 THEN 'amarelo' ELSE 'verde' END AS cor
FROM gaps
GROUP BY item
HAVING count(*) >= 3
