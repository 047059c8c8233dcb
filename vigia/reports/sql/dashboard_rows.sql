-- Silver with the columns that the dashboards share.
WITH spelled AS (
    SELECT *, trim(lower(strip_accents(prioridade)), ' ') AS spelling,
        (epoch_us(resolvido) - epoch_us(aberto)) / 1e6 AS elapsed,
        ['1', '2', '3', '4', '5', 'critica', 'alta', 'media', 'baixa', 'muito baixa'] AS known
    FROM silver_incidents
), keyed AS (
    SELECT *, coalesce(
        list_position(known, trim(split_part(spelling, '-', 1), ' ')),
        list_position([contains(spelling, k) FOR k IN known], true)) AS found
    FROM spelled
), unit AS (
    SELECT CASE WHEN count(*) < 20 OR median(elapsed / duracao) <= sqrt(60) THEN 1
                WHEN median(elapsed / duracao) <= sqrt(60 * 3600) THEN 60 ELSE 3600 END AS fator
    FROM spelled WHERE elapsed > 0 AND duracao > 0
)
SELECT * EXCLUDE (spelling, elapsed, known, found), aberto::DATE AS data,
    coalesce('P' || ((found - 1) % 5 + 1), trim(prioridade, ' '), '-') AS prio,
    CASE prio WHEN 'P1' THEN 4 WHEN 'P2' THEN 4 WHEN 'P3' THEN 12 WHEN 'P4' THEN 24 WHEN 'P5' THEN 96 END AS limite_h,
    coalesce(['Madrugada', 'Manhã', 'Tarde', 'Noite'][hour(aberto) // 6 + 1], 'Sem horário') AS turno,
    coalesce(elapsed, duracao::DOUBLE * fator) / 3600 AS horas,
    status IN ('Encerrado', 'Encerrado Automaticamente') AND resolvido IS NOT NULL AND horas > 0 AS timed,
    timed AND horas <= 720 AS resolution
FROM keyed, unit
