WITH queue AS (
    SELECT numero, row_number() OVER riskiest AS posicao, (sum(y) OVER riskiest)::BIGINT AS capturadas,
        count(*) OVER () AS n, sum(y) OVER () AS violations
    FROM scored_outcomes
    WINDOW riskiest AS (ORDER BY p DESC, numero)
)
SELECT posicao, numero, capturadas, 100 * posicao / n AS fila_pct, 100 * capturadas / violations AS captura_pct,
    posicao = min(posicao) FILTER (10 * capturadas >= 8 * violations) OVER () AS alcanca_80
FROM queue
WHERE violations > 0
QUALIFY alcanca_80 OR (posicao - 1) % greatest(n // 200, 1) = 0
