WITH RECURSIVE walk AS (
    SELECT id_rutina_ejercicio, peso_sugerido AS start_kg, 1 + porcentaje_incremento_base * 0.01 AS factor,
           0 AS step, peso_sugerido AS kg
    FROM rutina_ejercicio
    JOIN rutina USING (id_rutina)
    JOIN alumno USING (id_alumno)
    JOIN nivel_alumno USING (id_nivel_alumno)
    WHERE id_estado_rutina = 1 AND peso_sugerido > 0
    UNION ALL
    SELECT id_rutina_ejercicio, start_kg, factor, step + 1, round(kg * factor, 2)
    FROM walk
    WHERE kg < 1.5 * start_kg AND round(kg * factor, 2) > kg AND round(kg * factor, 2) < 10000
)
SELECT id_rutina_ejercicio, start_kg, max(step) AS n_steps, max(kg) AS final_kg, final_kg >= 1.5 * start_kg AS reached
FROM walk
GROUP BY id_rutina_ejercicio, start_kg
