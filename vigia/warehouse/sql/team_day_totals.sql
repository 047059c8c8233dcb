-- The gold team table of raw incidents. Rounding is done in whole hundredths.
WITH totals AS (
    SELECT grupo_designado, aberto::DATE AS data_referencia, count(*) AS n, sum(kpi_violado)::BIGINT AS late,
        sum(duracao) AS seconds, nullif(count(duracao), 0) AS timed
    FROM silver_rules(input_rows)
    WHERE grupo_designado IS NOT NULL AND aberto IS NOT NULL
    GROUP BY ALL
)
SELECT grupo_designado, data_referencia, n AS total_incidentes, late AS total_violacoes,
    ((20000 * late + n) // (2 * n) * 0.01)::DECIMAL(8, 2) AS pct_violacao,
    try_cast((sign(seconds) * ((200 * abs(seconds) + timed) // (2 * timed)))::DECIMAL(30) * 0.01 AS DECIMAL(18, 2))
        AS duracao_media_seg
FROM totals
