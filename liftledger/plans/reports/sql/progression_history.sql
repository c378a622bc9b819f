SELECT id_historial, fecha_resolucion, ['Aprobada', 'Rechazada', 'Modificada'][id_accion_progresion] AS accion,
       trainee.nombre || ' ' || apellido AS alumno, nombre_nivel AS nivel, exercise.nombre AS ejercicio,
       grupo_muscular, peso_anterior, peso_nuevo, peso_nuevo - peso_anterior AS diferencia_kg,
       coalesce(entry.observaciones, '-') AS observaciones
FROM nivel_alumno
JOIN alumno AS trainee USING (id_nivel_alumno)
JOIN rutina USING (id_alumno)
JOIN rutina_ejercicio USING (id_rutina)
JOIN ejercicio AS exercise USING (id_ejercicio)
JOIN sugerencia_progresion USING (id_rutina_ejercicio)
JOIN historial_progresion AS entry USING (id_sugerencia)
WHERE id_accion_progresion BETWEEN 1 AND 3
ORDER BY fecha_resolucion DESC, apellido, id_historial
