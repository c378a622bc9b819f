SELECT id_sugerencia, coach.nombre || ' ' || coach.apellido AS coach,
       trainee.nombre || ' ' || trainee.apellido AS alumno, nombre_nivel AS nivel_alumno,
       exercise.nombre AS ejercicio, fecha_sugerencia, peso_actual, suggestion.peso_sugerido
FROM coach
JOIN alumno AS trainee USING (id_coach)
JOIN nivel_alumno USING (id_nivel_alumno)
JOIN rutina USING (id_alumno)
JOIN rutina_ejercicio USING (id_rutina)
JOIN ejercicio AS exercise USING (id_ejercicio)
JOIN sugerencia_progresion AS suggestion USING (id_rutina_ejercicio)
WHERE id_estado_sugerencia = 1 AND starts_with(lower(coach.nombre || ' ' || coach.apellido), 'ana')
