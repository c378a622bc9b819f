SELECT 'all' AS call_name, * FROM objetivo_entrenamiento
UNION ALL
(SELECT 'one', * FROM objetivo_entrenamiento ORDER BY id_objetivo_entrenamiento DESC LIMIT 1)
ORDER BY call_name, id_objetivo_entrenamiento
