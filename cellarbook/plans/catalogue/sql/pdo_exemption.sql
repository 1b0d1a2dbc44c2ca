SELECT wine_id, pdo_name, pdo_name IS NOT DISTINCT FROM 'La Rioja' AS exempt,
       vintage IS NOT NULL AND pdo_id IS NOT NULL AND NOT exempt AS cap_applies
FROM wine
LEFT JOIN pdo USING (pdo_id)
