SELECT seq, pdo_id, pdo_name FROM $named_changes
