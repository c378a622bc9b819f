WITH trailing_misses AS (
    SELECT id_rutina_ejercicio, routine.id_alumno, fecha
    FROM rutina AS routine
    JOIN rutina_ejercicio USING (id_rutina)
    JOIN registro_ejercicio USING (id_rutina_ejercicio)
    JOIN sesion_entrenamiento USING (id_sesion)
    WHERE id_estado_rutina = 1
    QUALIFY bool_and(series_realizadas < series_objetivo OR repeticiones_realizadas < repeticiones_objetivo)
        OVER (PARTITION BY id_rutina_ejercicio ORDER BY fecha DESC, id_registro DESC)
)
SELECT id_rutina_ejercicio, id_alumno, count(*) AS n_misses, min(fecha) AS since_date, max(fecha) AS last_date
FROM trailing_misses
GROUP BY ALL
HAVING n_misses >= 3
