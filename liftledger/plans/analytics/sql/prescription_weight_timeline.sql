WITH kept AS (
    FROM historial_progresion JOIN sugerencia_progresion USING (id_sugerencia)
    WHERE id_estado_sugerencia = 4
    QUALIFY id_historial = max(id_historial) OVER (PARTITION BY id_rutina_ejercicio, fecha_resolucion)
)
SELECT id_rutina_ejercicio, fecha_resolucion AS valid_from,
       lead(fecha_resolucion) OVER (PARTITION BY id_rutina_ejercicio ORDER BY fecha_resolucion) AS valid_to,
       peso_nuevo AS weight_kg, id_historial
FROM kept
