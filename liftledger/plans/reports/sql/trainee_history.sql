SELECT id_historial, id_alumno,
       row_number() OVER (PARTITION BY id_alumno ORDER BY fecha_resolucion DESC, id_historial DESC) AS seq,
       fecha_resolucion, ['Aprobada', 'Rechazada', 'Modificada'][id_accion_progresion] AS accion,
       exercise.nombre AS ejercicio, grupo_muscular, routine.nombre AS rutina, peso_anterior, peso_nuevo,
       peso_nuevo - peso_anterior AS diferencia_kg, coalesce(entry.observaciones, '-') AS observaciones
FROM rutina AS routine
JOIN rutina_ejercicio USING (id_rutina)
JOIN ejercicio AS exercise USING (id_ejercicio)
JOIN sugerencia_progresion USING (id_rutina_ejercicio)
JOIN historial_progresion AS entry USING (id_sugerencia)
WHERE id_accion_progresion BETWEEN 1 AND 3
