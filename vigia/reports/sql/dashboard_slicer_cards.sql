WITH selected AS (
    SELECT d.*, s.p, priority, shift, por_equipe, if(por_equipe, grupo_designado, 'Todos') AS equipe,
        count(*) FILTER (data = '2025-12-09') OVER (PARTITION BY priority, shift, por_equipe, equipe) = 0 AS dia_vazio
    FROM dashboard_rows d LEFT JOIN valid_scores s USING (numero),
        unnest(['Todos', 'P1', 'P2', 'P3', 'P4', 'P5', 'P1,P2']) a(priority),
        unnest(['Todos', 'Madrugada', 'Manhã', 'Tarde', 'Noite']) b(shift), unnest([false, true]) c(por_equipe)
    WHERE (priority = 'Todos' OR list_contains(string_split(priority, ','), prio)) AND shift IN ('Todos', turno)
        AND (NOT por_equipe OR grupo_designado IS NOT NULL)
), marked AS (
    SELECT *, dia_vazio OR data = '2025-12-09' AS shown, data BETWEEN '2025-12-01' AND '2025-12-31' AS in_month
    FROM selected
)
SELECT priority AS prio, shift AS turno, por_equipe, equipe, dia_vazio, count(*) FILTER (shown) AS abertos,
    count(*) FILTER (shown AND marked.prio IN ('P1', 'P2')) AS criticos,
    count(*) FILTER (shown AND status IS DISTINCT FROM 'Sem Intervenção') AS humanos,
    count(*) FILTER (shown AND p > 0.75) AS quase_violacoes,
    avg(horas) FILTER (resolution AND resolvido::DATE BETWEEN '2025-12-03' AND '2025-12-09') AS mttr_semana_h,
    count(*) FILTER (in_month AND kpi_violado = 1) AS violacoes,
    100 * avg(1 - kpi_violado) FILTER (in_month AND entrou_kpi = 'SIM') AS cumprimento_pct
FROM marked GROUP BY priority, shift, por_equipe, equipe, dia_vazio
