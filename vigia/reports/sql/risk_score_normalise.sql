WITH written AS (
    SELECT DISTINCT seq, dt_carga, probabilidade,
        replace(regexp_replace(probabilidade_texto, '[% .]', '', 'g'), ',', '.') AS digits
    FROM risk_log
), numbers AS (
    SELECT *, CASE WHEN isfinite(probabilidade) THEN probabilidade
                   WHEN regexp_full_match(digits, '-?[0-9]+(\.[0-9]+)?') THEN digits::DOUBLE END AS v
    FROM written
), scaled AS (
    SELECT seq,
        v * CASE WHEN 10 * count(*) FILTER (v <= 1) OVER batch > 9 * count(v) OVER batch THEN 100 ELSE 1 END AS pct
    FROM numbers
    WINDOW batch AS (PARTITION BY dt_carga)
)
SELECT seq, pct,
    CASE WHEN r >= 90 THEN 'Crítico' WHEN r >= 75 THEN 'Alto' WHEN r >= 60 THEN 'Médio' ELSE 'Baixo' END AS faixa,
    CASE WHEN r >= 70 THEN 'ALTO' WHEN r >= 30 THEN 'MEDIO' ELSE 'BAIXO' END AS risco,
    translate(format('{:,.1f}', round(r, 1)::DOUBLE), ',.', '.,') || '%' AS exibido
FROM (SELECT *, pct::DECIMAL(30, 6) AS r FROM scaled)
