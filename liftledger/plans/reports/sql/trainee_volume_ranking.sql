WITH totals AS (
    SELECT id_alumno, count(DISTINCT id_sesion) AS sessions,
           sum(series_realizadas::DECIMAL(20, 0) * repeticiones_realizadas * peso_utilizado) AS kg
    FROM sesion_entrenamiento LEFT JOIN registro_ejercicio USING (id_sesion)
    GROUP BY ALL
)
SELECT id_alumno, row_number() OVER (ORDER BY coalesce(kg, 0) DESC, id_alumno) AS ranking,
       nombre || ' ' || apellido AS alumno, nombre_nivel AS nivel, coalesce(sessions, 0) AS total_sesiones,
       coalesce(kg, 0)::DECIMAL(38, 6) AS volumen_total_kg
FROM alumno JOIN nivel_alumno USING (id_nivel_alumno) LEFT JOIN totals USING (id_alumno)
ORDER BY ranking
