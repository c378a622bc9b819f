SELECT id_nivel_alumno, nombre_nivel AS nivel, count(*) AS total_sugerencias,
       count(*) FILTER (id_estado_sugerencia = 1) AS pendientes,
       count(*) FILTER (id_estado_sugerencia = 2) AS aprobadas,
       count(*) FILTER (id_estado_sugerencia = 3) AS rechazadas,
       count(*) FILTER (id_estado_sugerencia = 4) AS aplicadas,
       ((20000 * (aprobadas + aplicadas) + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(5, 2) AS pct_aprobacion
FROM nivel_alumno
JOIN alumno USING (id_nivel_alumno)
JOIN rutina USING (id_alumno)
JOIN rutina_ejercicio USING (id_rutina)
JOIN sugerencia_progresion USING (id_rutina_ejercicio)
GROUP BY id_nivel_alumno, nombre_nivel
ORDER BY id_nivel_alumno
