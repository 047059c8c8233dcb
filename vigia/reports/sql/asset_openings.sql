-- The dated rows that name an asset, with that asset as item.
SELECT *, trim(item_configuracao, ' ') AS item
FROM input_rows
WHERE aberto IS NOT NULL
    AND upper(trim(item_configuracao, ' ')) NOT IN ('', 'NAN', 'NONE', 'NULL', '<NA>', '-', 'SEM_IC', 'SEM IC')
