SELECT id_alumno,
       trainee.nombre || ' ' || trainee.apellido AS alumno,
       ['Activo', 'Pausado', 'Baja'][id_estado_alumno] AS estado,
       nombre_nivel AS nivel,
       coalesce(nombre_objetivo, 'Sin objetivo') AS objetivo,
       coach.nombre || ' ' || coach.apellido AS coach,
       especialidad, fecha_alta
FROM alumno AS trainee
JOIN coach USING (id_coach)
JOIN nivel_alumno USING (id_nivel_alumno)
LEFT JOIN objetivo_entrenamiento USING (id_objetivo_entrenamiento)
WHERE id_estado_alumno BETWEEN 1 AND 3
ORDER BY coach.apellido, trainee.apellido, id_alumno
