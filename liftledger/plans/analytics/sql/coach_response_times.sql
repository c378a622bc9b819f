WITH waits AS (
    SELECT id_coach, id_sugerencia, min(fecha_resolucion - fecha_sugerencia)::INTEGER AS days
    FROM alumno
    JOIN rutina USING (id_alumno)
    JOIN rutina_ejercicio USING (id_rutina)
    JOIN sugerencia_progresion USING (id_rutina_ejercicio)
    JOIN historial_progresion USING (id_sugerencia)
    GROUP BY ALL
    HAVING days >= 0
)
SELECT id_coach, count(*) AS n_resolved,
       list(days ORDER BY days)[(n_resolved + 1) // 2] AS median_days,
       list(days ORDER BY days)[(9 * n_resolved + 9) // 10] AS p90_days,
       max(days) AS max_days
FROM waits
GROUP BY id_coach
