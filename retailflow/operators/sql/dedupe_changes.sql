SELECT DISTINCT * FROM line_changes
