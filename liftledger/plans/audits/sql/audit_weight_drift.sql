WITH latest AS (
    SELECT id_rutina_ejercicio, id_sugerencia, peso_sugerido AS applied_weight
    FROM sugerencia_progresion
    WHERE id_estado_sugerencia = 4
    QUALIFY row_number() OVER (PARTITION BY id_rutina_ejercicio ORDER BY fecha_sugerencia DESC, id_sugerencia DESC) = 1
)
SELECT latest.*, peso_sugerido AS current_weight, peso_sugerido - applied_weight AS drift_kg
FROM latest JOIN rutina_ejercicio USING (id_rutina_ejercicio)
WHERE peso_sugerido <> applied_weight
