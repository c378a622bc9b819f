WITH loads AS (
    SELECT id_sesion, sum(series_realizadas::DECIMAL(20, 0) * repeticiones_realizadas * peso_utilizado) AS kg
    FROM registro_ejercicio
    GROUP BY ALL
)
SELECT id_sesion, fecha, nombre || ' ' || apellido AS alumno,
       ['Completa', 'Parcial', 'Cancelada'][id_estado_sesion] AS estado_sesion,
       try_cast(coalesce(kg, 0) AS DECIMAL(12, 2)) AS volumen_kg
FROM sesion_entrenamiento
JOIN alumno USING (id_alumno)
LEFT JOIN loads USING (id_sesion)
WHERE id_estado_sesion BETWEEN 1 AND 3
ORDER BY fecha DESC, id_sesion
