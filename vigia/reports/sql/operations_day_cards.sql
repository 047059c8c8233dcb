WITH counted AS (
    SELECT data, count(*) AS abertos, count(*) FILTER (prio IN ('P1', 'P2')) AS criticos,
        count(*) FILTER (status = 'Sem Intervenção') AS automaticos,
        count(*) FILTER (status IS DISTINCT FROM 'Sem Intervenção') AS humanos,
        count(*) FILTER (p > 0.75) AS quase_violacoes, count(*) FILTER (p > 0.9) AS risco_critico
    FROM dashboard_rows LEFT JOIN valid_scores USING (numero)
    WHERE data IS NOT NULL GROUP BY data
)
SELECT counted.*, previsto, 100 * (abertos / nullif(previsto, 0) - 1) AS vs_previsto_pct,
    avg(abertos) OVER (ORDER BY data ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS media_historica
FROM counted LEFT JOIN logged_forecasts ON data_alvo = data AND tipo = 'total' AND horizonte = 'D+1'
