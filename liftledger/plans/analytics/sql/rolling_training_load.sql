WITH days AS (
    SELECT id_alumno, fecha,
           coalesce(sum(series_realizadas::DECIMAL(20, 0) * repeticiones_realizadas * peso_utilizado), 0) AS day_kg
    FROM sesion_entrenamiento LEFT JOIN registro_ejercicio USING (id_sesion)
    GROUP BY ALL
)
SELECT today.id_alumno, today.fecha, today.day_kg,
       sum(earlier.day_kg) FILTER (today.fecha - earlier.fecha < 7) AS last7_kg,
       sum(earlier.day_kg) AS last28_kg,
       4 * last7_kg::DOUBLE / nullif(last28_kg, 0)::DOUBLE AS load_ratio
FROM days AS today
JOIN days AS earlier ON earlier.id_alumno = today.id_alumno AND today.fecha - earlier.fecha BETWEEN 0 AND 27
GROUP BY today.id_alumno, today.fecha, today.day_kg
