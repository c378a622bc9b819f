WITH due AS (
    SELECT id_rutina_ejercicio, routine.id_alumno, id_sesion
    FROM rutina_ejercicio
    JOIN rutina AS routine USING (id_rutina)
    LEFT JOIN sesion_entrenamiento AS session
           ON session.id_alumno = routine.id_alumno AND id_estado_sesion IN (1, 2)
          AND fecha BETWEEN fecha_inicio AND coalesce(fecha_fin, DATE 'infinity')
)
SELECT id_rutina_ejercicio, id_alumno, count(DISTINCT id_sesion) AS n_due,
       count(DISTINCT id_sesion) FILTER (id_registro IS NOT NULL) AS n_done,
       ((20000 * n_done + n_due) // nullif(2 * n_due, 0) * 0.01)::DECIMAL(5, 2) AS pct_done
FROM due LEFT JOIN registro_ejercicio USING (id_rutina_ejercicio, id_sesion)
GROUP BY id_rutina_ejercicio, id_alumno
