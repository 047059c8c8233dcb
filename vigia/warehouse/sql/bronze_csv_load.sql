WITH split AS (
    SELECT seq, [
        nullif(CASE WHEN f LIKE '"%' THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END, '')
        FOR f IN regexp_extract_all(texto || ';', '("(?:[^"]|"")*"|[^";]*);', 1)] AS f
    FROM incident_csv
    WHERE linha <> 1 AND regexp_full_match(texto || ';', '(("([^"]|"")*"|[^";\r\n]*);)+')
), typed AS (
    SELECT *, [
        CASE WHEN strftime(try_cast(t AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = t AND t >= '0001' AND length(t) = 19
             THEN try_cast(t AS TIMESTAMP) END
        FOR t IN f[8:10]] AS moments
    FROM split WHERE len(f) = 19
)
SELECT seq, f[1] AS numero, f[2] AS prioridade, f[3] AS produto, f[4] AS categoria, f[5] AS subcategoria,
    f[6] AS grupo_designado, f[7] AS item_configuracao, moments[1] AS aberto, moments[2] AS resolvido,
    moments[3] AS encerrado,
    CASE WHEN regexp_full_match(f[11], '-?[0-9]+') THEN try_cast(f[11] AS BIGINT) END AS duracao,
    f[12] AS codigo_fechamento, f[13] AS descricao_resumida, f[14] AS solucao, f[15] AS aberto_por,
    f[16] AS incidente_pai, f[17] AS status, f[18] AS entrou_kpi, f[19] AS kpi_violado
FROM typed
