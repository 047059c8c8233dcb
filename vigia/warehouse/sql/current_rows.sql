-- The last row written per ticket in a prediction log.
SELECT * REPLACE (trim(numero, ' ') AS numero), count(DISTINCT seq) OVER ticket AS versoes
FROM input_rows AS log
WHERE log.numero IS NOT NULL
WINDOW ticket AS (PARTITION BY trim(log.numero, ' '))
QUALIFY row_number() OVER (ticket ORDER BY seq DESC) = 1
