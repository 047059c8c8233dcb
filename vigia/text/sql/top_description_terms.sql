SELECT termo, count(*) AS incidentes, row_number() OVER (ORDER BY count(*) DESC, termo) AS posicao
FROM distinct_title_terms(incidents)
GROUP BY termo
