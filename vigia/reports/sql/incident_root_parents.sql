WITH RECURSIVE links AS (
    SELECT child.numero, parent.numero AS pai
    FROM incidents child
    LEFT JOIN incidents parent ON parent.numero = nullif(trim(child.incidente_pai, ' '), child.numero)
), descent AS (
    SELECT numero, numero AS raiz, 0 AS profundidade FROM links WHERE pai IS NULL
    UNION ALL
    SELECT links.numero, raiz, profundidade + 1 FROM links JOIN descent ON links.pai = descent.numero
)
SELECT numero, raiz, profundidade, raiz IS NULL AS em_ciclo, nullif(count(raiz) OVER (PARTITION BY raiz), 0) AS familia
FROM links LEFT JOIN descent USING (numero)
