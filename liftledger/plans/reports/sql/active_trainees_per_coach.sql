SELECT id_coach, nombre || ' ' || apellido AS coach, especialidad, alumnos_activos
FROM (SELECT id_coach, count(*) AS alumnos_activos FROM alumno WHERE id_estado_alumno = 1 GROUP BY ALL)
JOIN coach USING (id_coach)
ORDER BY alumnos_activos DESC, id_coach
