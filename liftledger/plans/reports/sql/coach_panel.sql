SELECT id_coach, nombre || ' ' || apellido AS coach, email, especialidad,
       ['Activo', 'Inactivo', 'Suspendido'][id_estado_coach] AS estado_coach,
       (SELECT count(*) FROM alumno WHERE id_coach = card.id_coach AND id_estado_alumno = 1) AS total_alumnos_activos
FROM coach AS card
WHERE id_estado_coach BETWEEN 1 AND 3
