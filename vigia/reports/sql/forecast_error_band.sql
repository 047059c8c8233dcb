WITH banded AS (
    SELECT *, max(data_alvo) OVER series AS last_day,
        least(0.6, greatest(0.03,
            coalesce(nullif(avg(abs(previsto - "real") / nullif("real", 0)) OVER series, 0), 0.12))) AS banda,
        avg("real") OVER (series ORDER BY data_alvo ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
    FROM forecast_vs_actual
    WHERE previsto IS NOT NULL
    WINDOW series AS (PARTITION BY tipo, serie, horizonte)
)
SELECT * EXCLUDE (last_day, earlier), previsto * (1 - banda) AS inferior, previsto * (1 + banda) AS superior,
    "real" < inferior - 1e-6 OR "real" > superior + 1e-6 AS fora,
    100 * (previsto / nullif(earlier, 0) - 1) AS vs_media_pct
FROM banded
WHERE data_alvo >= last_day - 60
