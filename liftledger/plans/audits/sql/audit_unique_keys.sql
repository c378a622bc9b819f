WITH keyed (table_name, row_id, key) AS (
    SELECT 'objetivo_entrenamiento', id_objetivo_entrenamiento, nombre_objetivo FROM objetivo_entrenamiento
    UNION ALL SELECT 'nivel_alumno', id_nivel_alumno, nombre_nivel FROM nivel_alumno
    UNION ALL SELECT 'ejercicio', id_ejercicio, nombre FROM ejercicio
    UNION ALL SELECT 'coach', id_coach, email FROM coach
    UNION ALL SELECT 'alumno', id_alumno, email FROM alumno
    UNION ALL SELECT 'rutina', id_rutina, concat_ws('/', id_alumno, fecha_inicio, nombre) FROM rutina
    UNION ALL SELECT 'rutina_ejercicio', id_rutina_ejercicio, id_rutina || '/' || id_ejercicio FROM rutina_ejercicio
    UNION ALL SELECT 'sesion_entrenamiento', id_sesion, id_alumno || '/' || fecha FROM sesion_entrenamiento
    UNION ALL SELECT 'registro_ejercicio', id_registro, id_sesion || '/' || id_rutina_ejercicio FROM registro_ejercicio
    UNION ALL SELECT 'historial_progresion', id_historial, id_sugerencia::TEXT FROM historial_progresion
)
SELECT table_name, row_id, min(row_id) OVER same AS first_id, count(*) OVER same AS n_rows
FROM keyed
WINDOW same AS (PARTITION BY table_name, lower(rtrim(key, ' ')))
QUALIFY n_rows > 1
