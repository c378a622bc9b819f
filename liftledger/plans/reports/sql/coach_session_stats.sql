WITH totals AS (
    SELECT id_coach, id_estado_sesion, count(DISTINCT id_sesion) AS n,
           coalesce(sum(series_realizadas::HUGEINT * repeticiones_realizadas * (peso_utilizado * 100)::BIGINT), 0)
               AS cents
    FROM coach
    JOIN alumno USING (id_coach)
    JOIN sesion_entrenamiento USING (id_alumno)
    LEFT JOIN registro_ejercicio USING (id_sesion)
    WHERE id_estado_sesion BETWEEN 1 AND 3
    GROUP BY ALL
)
SELECT id_coach, ['Completa', 'Parcial', 'Cancelada'][id_estado_sesion] AS estado_sesion, n AS total_sesiones,
       cents::DECIMAL(36, 0) * 0.01 AS volumen_total_kg,
       try_cast((sign(cents) * ((2 * abs(cents) + n) // (2 * n)))::DECIMAL(36, 0) * 0.01 AS DECIMAL(10, 2))
           AS volumen_promedio_kg
FROM totals
ORDER BY id_coach, n DESC, estado_sesion
