WITH departed AS (
    SELECT id_alumno FROM alumno WHERE id_estado_alumno = 3
), sessions AS (
    SELECT id_sesion, id_alumno FROM sesion_entrenamiento JOIN departed USING (id_alumno)
), routines AS (
    SELECT id_rutina, id_alumno FROM rutina JOIN departed USING (id_alumno)
), prescriptions AS (
    SELECT id_rutina_ejercicio, id_rutina, id_alumno,
           id_rutina_ejercicio NOT IN (
               SELECT id_rutina_ejercicio FROM registro_ejercicio ANTI JOIN sessions USING (id_sesion)
           ) AS archived
    FROM rutina_ejercicio JOIN routines USING (id_rutina)
), suggestions AS (
    SELECT id_sugerencia, id_alumno, archived FROM sugerencia_progresion JOIN prescriptions USING (id_rutina_ejercicio)
), staying AS (
    FROM prescriptions WHERE NOT archived
)
SELECT 'alumno' AS table_name, id_alumno AS row_id, id_alumno,
       id_alumno NOT IN (SELECT id_alumno FROM staying) AS archived
FROM departed
UNION ALL SELECT 'rutina', *, id_rutina NOT IN (SELECT id_rutina FROM staying) FROM routines
UNION ALL SELECT 'rutina_ejercicio', id_rutina_ejercicio, id_alumno, archived FROM prescriptions
UNION ALL SELECT 'sesion_entrenamiento', *, true FROM sessions
UNION ALL SELECT 'registro_ejercicio', id_registro, id_alumno, true
FROM registro_ejercicio JOIN sessions USING (id_sesion)
UNION ALL SELECT 'sugerencia_progresion', * FROM suggestions
UNION ALL SELECT 'historial_progresion', id_historial, id_alumno, archived
FROM historial_progresion JOIN suggestions USING (id_sugerencia)
