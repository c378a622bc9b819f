WITH weights AS (
    SELECT id_ejercicio, id_nivel_alumno, count(*) AS n, list(peso_utilizado ORDER BY peso_utilizado) AS kg
    FROM registro_ejercicio
    JOIN sesion_entrenamiento USING (id_sesion)
    JOIN alumno USING (id_alumno)
    JOIN rutina_ejercicio USING (id_rutina_ejercicio)
    WHERE peso_utilizado > 0
    GROUP BY ALL
)
SELECT id_ejercicio, id_nivel_alumno, n AS n_records,
       kg[(n + 9) // 10] AS p10_kg, kg[(n + 1) // 2] AS p50_kg, kg[(9 * n + 9) // 10] AS p90_kg
FROM weights
