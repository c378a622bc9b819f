WITH wide AS (
    SELECT 'objetivo_entrenamiento' AS table_name, #1 AS row_id, COLUMNS('^id_') FROM objetivo_entrenamiento
    UNION ALL BY NAME SELECT 'nivel_alumno' AS table_name, #1 AS row_id, COLUMNS('^id_') FROM nivel_alumno
    UNION ALL BY NAME SELECT 'ejercicio' AS table_name, #1 AS row_id, COLUMNS('^id_') FROM ejercicio
    UNION ALL BY NAME SELECT 'coach' AS table_name, #1 AS row_id, COLUMNS('^id_') FROM coach
    UNION ALL BY NAME SELECT 'alumno' AS table_name, #1 AS row_id, COLUMNS('^id_') FROM alumno
    UNION ALL BY NAME SELECT 'rutina' AS table_name, #1 AS row_id, COLUMNS('^id_') FROM rutina
    UNION ALL BY NAME SELECT 'rutina_ejercicio' AS table_name, #1 AS row_id, COLUMNS('^id_') FROM rutina_ejercicio
    UNION ALL BY NAME
    SELECT 'sesion_entrenamiento' AS table_name, #1 AS row_id, COLUMNS('^id_') FROM sesion_entrenamiento
    UNION ALL BY NAME SELECT 'registro_ejercicio' AS table_name, #1 AS row_id, COLUMNS('^id_') FROM registro_ejercicio
    UNION ALL BY NAME
    SELECT 'sugerencia_progresion' AS table_name, #1 AS row_id, COLUMNS('^id_') FROM sugerencia_progresion
    UNION ALL BY NAME
    SELECT 'historial_progresion' AS table_name, #1 AS row_id, COLUMNS('^id_') FROM historial_progresion
), ids AS (
    UNPIVOT wide ON COLUMNS('^id_')::BIGINT INTO NAME column_name VALUE id
), valid (column_name, id) AS (
    SELECT 'id_objetivo_entrenamiento', #1 FROM objetivo_entrenamiento
    UNION ALL SELECT 'id_nivel_alumno', #1 FROM nivel_alumno
    UNION ALL SELECT 'id_ejercicio', #1 FROM ejercicio
    UNION ALL SELECT 'id_coach', #1 FROM coach
    UNION ALL SELECT 'id_alumno', #1 FROM alumno
    UNION ALL SELECT 'id_rutina', #1 FROM rutina
    UNION ALL SELECT 'id_rutina_ejercicio', #1 FROM rutina_ejercicio
    UNION ALL SELECT 'id_sesion', #1 FROM sesion_entrenamiento
    UNION ALL SELECT 'id_registro', #1 FROM registro_ejercicio
    UNION ALL SELECT 'id_sugerencia', #1 FROM sugerencia_progresion
    UNION ALL SELECT 'id_historial', #1 FROM historial_progresion
    UNION ALL SELECT 'id_estado_coach', unnest([1, 2, 3])
    UNION ALL SELECT 'id_estado_alumno', unnest([1, 2, 3])
    UNION ALL SELECT 'id_estado_rutina', unnest([1, 2, 3])
    UNION ALL SELECT 'id_estado_sesion', unnest([1, 2, 3])
    UNION ALL SELECT 'id_estado_sugerencia', unnest([1, 2, 3, 4])
    UNION ALL SELECT 'id_accion_progresion', unnest([1, 2, 3])
)
SELECT table_name, row_id, column_name, id AS bad_value
FROM ids ANTI JOIN valid USING (column_name, id)
