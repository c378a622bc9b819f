SELECT id_registro, id_sesion, id_rutina_ejercicio,
       session.id_alumno AS session_trainee, routine.id_alumno AS routine_trainee,
       count(*) OVER (PARTITION BY id_rutina_ejercicio) AS n_foreign
FROM registro_ejercicio
JOIN sesion_entrenamiento AS session USING (id_sesion)
JOIN rutina_ejercicio USING (id_rutina_ejercicio)
JOIN rutina AS routine USING (id_rutina)
WHERE session.id_alumno <> routine.id_alumno
