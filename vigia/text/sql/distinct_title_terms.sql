-- Each row once per distinct term of its title.
SELECT * FROM (
    SELECT *, unnest(list_distinct(regexp_extract_all(lower(descricao_resumida), '[a-z0-9à-ÿ]+'))) AS termo
    FROM input_rows
)
WHERE length(termo) >= 3 AND NOT regexp_full_match(termo, '[0-9]+')
    AND termo NOT IN (
        'das', 'dos', 'nos', 'nas', 'para', 'por', 'com', 'sem', 'uma', 'que', 'the', 'for', 'and', 'with',
        'problem', 'alert', 'alerta', 'incidente', 'incident', 'check', 'error', 'erro', 'nao', 'não', 'null', 'nan',
        'none')
