WITH decisions AS (
    SELECT id_sugerencia, min(id_solicitud) AS decided_by, arg_min(estado, id_solicitud) AS decision
    FROM solicitud
    WHERE operacion = 'resolver_sugerencia' AND estado IN (2, 3, 4)
    GROUP BY ALL
), copied AS (
    SELECT DISTINCT ON (id_rutina_ejercicio) id_rutina_ejercicio, id_sugerencia, peso_sugerido AS kg
    FROM decisions JOIN sugerencia_progresion USING (id_sugerencia)
    WHERE id_estado_sugerencia = 1 AND decision = 4
    ORDER BY decided_by DESC
)
SELECT id_rutina_ejercicio, peso_sugerido AS weight_before, coalesce(kg, peso_sugerido) AS peso_sugerido, id_sugerencia
FROM rutina_ejercicio LEFT JOIN copied USING (id_rutina_ejercicio)
