WITH weeks AS (
    SELECT id_alumno, date_trunc('week', fecha)::DATE AS week_start, grupo_muscular,
           sum(series_realizadas)::BIGINT AS n_sets,
           sum(series_realizadas::DECIMAL(20, 0) * repeticiones_realizadas * peso_utilizado) AS volume_kg
    FROM registro_ejercicio
    JOIN sesion_entrenamiento USING (id_sesion)
    JOIN rutina_ejercicio USING (id_rutina_ejercicio)
    JOIN ejercicio USING (id_ejercicio)
    GROUP BY ALL
)
SELECT weeks.*, volume_kg - coalesce(before_kg, 0) AS change_kg
FROM weeks
LEFT JOIN (SELECT id_alumno, week_start + 7 AS week_start, grupo_muscular, volume_kg AS before_kg FROM weeks)
    USING (id_alumno, week_start, grupo_muscular)
