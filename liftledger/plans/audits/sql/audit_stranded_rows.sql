SELECT 'alumno' AS table_name, id_alumno AS row_id, 'coach' AS parent_table, id_coach AS parent_id,
       id_estado_coach AS parent_state
FROM alumno JOIN coach USING (id_coach)
WHERE id_estado_alumno = 1 AND id_estado_coach <> 1
UNION ALL
SELECT 'rutina', id_rutina, 'alumno', id_alumno, id_estado_alumno
FROM rutina JOIN alumno USING (id_alumno)
WHERE id_estado_rutina = 1 AND id_estado_alumno <> 1
UNION ALL
SELECT 'sugerencia_progresion', id_sugerencia, 'rutina', id_rutina, id_estado_rutina
FROM sugerencia_progresion JOIN rutina_ejercicio USING (id_rutina_ejercicio) JOIN rutina USING (id_rutina)
WHERE id_estado_sugerencia = 1 AND id_estado_rutina <> 1
