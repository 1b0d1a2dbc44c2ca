SELECT vintage, pdo_id, pdo_name, wine_count FROM $wine_groups WHERE wine_count > 3 AND NOT exempt
