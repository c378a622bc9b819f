WITH counts AS (
    SELECT id_alumno, count(*) AS n,
           count(*) FILTER (series_realizadas >= series_objetivo AND repeticiones_realizadas >= repeticiones_objetivo)
               AS completed
    FROM registro_ejercicio
    JOIN sesion_entrenamiento USING (id_sesion)
    JOIN rutina_ejercicio USING (id_rutina_ejercicio)
    SEMI JOIN rutina USING (id_rutina)
    GROUP BY ALL
)
SELECT id_alumno, nombre || ' ' || apellido AS alumno, n AS total_registros, completed AS registros_completados,
       ((20000 * completed + n) // (2 * n) * 0.01)::DECIMAL(5, 2) AS pct_cumplimiento
FROM counts JOIN alumno USING (id_alumno)
ORDER BY pct_cumplimiento DESC, id_alumno
