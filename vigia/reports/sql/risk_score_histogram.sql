WITH bins AS (SELECT range::INT AS de_pct, de_pct + 5 AS ate_pct FROM range(0, 100, 5))
SELECT de_pct, ate_pct, count(p) AS incidentes, 100 * count(p) / nullif(sum(count(p)) OVER (), 0) AS pct
FROM bins LEFT JOIN valid_scores ON round(100 * p, 6) >= de_pct AND (round(100 * p, 6) < ate_pct OR ate_pct = 100)
GROUP BY de_pct, ate_pct
