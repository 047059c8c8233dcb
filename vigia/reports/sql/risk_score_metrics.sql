WITH ranked AS (
    SELECT *, rank() OVER (ORDER BY p) + (count(*) OVER (PARTITION BY p) - 1) / 2 AS mean_rank FROM scored_outcomes
), overall AS (
    SELECT avg(y) AS taxa_base, avg((p - y) ^ 2) AS brier,
        (sum(y * mean_rank) - sum(y) * (sum(y) + 1) / 2) / nullif(sum(y) * sum(1 - y), 0) AS auc
    FROM ranked
), confusion AS (
    SELECT limiar_pct,
        count(*) FILTER (y = 1 AND p >= limiar_pct / 100) AS vp,
        count(*) FILTER (y = 0 AND p >= limiar_pct / 100) AS fp,
        count(*) FILTER (y = 1 AND p < limiar_pct / 100) AS fn, count(*) FILTER (y = 0 AND p < limiar_pct / 100) AS vn
    FROM (SELECT unnest([20, 30, 40, 75]) AS limiar_pct) LEFT JOIN scored_outcomes ON true
    GROUP BY limiar_pct
)
SELECT confusion.*, (vp + vn) / nullif(vp + fp + fn + vn, 0) AS acuracia, vp / nullif(vp + fp, 0) AS precisao,
    vp / nullif(vp + fn, 0) AS recall, overall.*
FROM confusion, overall
