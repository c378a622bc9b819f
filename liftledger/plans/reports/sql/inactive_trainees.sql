SELECT id_alumno, trainee.nombre || ' ' || trainee.apellido AS alumno, nombre_nivel AS nivel,
       coach.nombre || ' ' || coach.apellido AS coach
FROM alumno AS trainee
JOIN coach USING (id_coach)
JOIN nivel_alumno USING (id_nivel_alumno)
ANTI JOIN (FROM sesion_entrenamiento WHERE fecha >= DATE '2026-06-01') USING (id_alumno)
WHERE id_estado_alumno = 1
ORDER BY trainee.apellido, id_alumno
