WITH spelled AS (
    SELECT *, trim(lower(strip_accents(prioridade)), ' ') AS spelling,
        ['1', '2', '3', '4', '5', 'critica', 'alta', 'media', 'baixa', 'muito baixa'] AS known,
        coalesce(list_position(known, trim(split_part(spelling, '-', 1), ' ')),
                 list_position([contains(spelling, k) FOR k IN known], true)) AS found
    FROM silver_rules(incident_feed_upsert) WHERE aberto IS NOT NULL
), counted AS (
    SELECT aberto::DATE AS data, count(*) AS abertos, count(*) FILTER (found IN (1, 2, 6, 7)) AS criticos,
        count(*) FILTER (status IS DISTINCT FROM 'Sem Intervenção') AS humanos,
        count(*) FILTER (p > 0.75) AS quase_violacoes, count(*) FILTER (resolvido IS NULL) AS pendentes,
        count(*) FILTER (kpi_violado = 1) AS violacoes
    FROM spelled LEFT JOIN valid_scores USING (numero) GROUP BY 1
)
SELECT data, abertos, criticos, humanos, quase_violacoes, previsto,
    avg(abertos) OVER (ORDER BY data ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS media_historica,
    pendentes, violacoes
FROM counted LEFT JOIN logged_forecasts ON data_alvo = data AND tipo = 'total' AND horizonte = 'D+1'
