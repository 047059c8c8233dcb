SELECT data, turno, equipe,
    (row_number() OVER (PARTITION BY data, turno ORDER BY count(*) DESC, equipe))::INT AS posicao,
    count(*) AS abertos, count(*) FILTER (herdado) AS herdados,
    count(*) FILTER (prazo_pct >= 100) AS estourado, count(*) FILTER (prazo_pct >= 75 AND prazo_pct < 100) AS perto,
    count(*) FILTER (prazo_pct < 75) AS dentro, count(*) FILTER (prazo_pct IS NULL) AS sem_prazo
FROM (SELECT *, coalesce(grupo_designado, 'Sem grupo') AS equipe FROM open_at_shift_end)
GROUP BY data, turno, equipe
QUALIFY posicao <= 10
