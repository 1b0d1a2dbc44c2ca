-- Each change once, with whether the cap applies to it and the message if it is capped.
SELECT DISTINCT c.*, pdo_name,
       vintage IS NOT NULL AND pdo_id IS NOT NULL AND pdo_name IS DISTINCT FROM 'La Rioja'
           AS cap_applies,
       'No se permiten más de 3 vinos con la misma añada (' || vintage
           || ') y denominación de origen (' || coalesce(pdo_name, '<NULL>') || ')' AS cap_message
FROM wine_change c
LEFT JOIN pdo USING (pdo_id)
