WITH checked AS (
    SELECT DISTINCT id_solicitud, id_rutina_ejercicio, recibida_en,
           CASE WHEN id_rutina_ejercicio IN (SELECT id_rutina_ejercicio FROM sugerencia_progresion
                                             WHERE id_estado_sugerencia = 1) THEN 'already_pending'
                WHEN peso_nuevo < peso THEN 'weight_decrease'
                WHEN porcentaje NOT BETWEEN 0.01 AND 100 THEN 'bad_percentage'
                WHEN id_rutina_ejercicio IN (SELECT id_rutina_ejercicio FROM rutina_ejercicio)
                     AND peso >= 0 AND peso_nuevo >= 0 AND porcentaje IS NOT NULL AND length(texto) <= 300 THEN 'ok'
                ELSE 'constraint' END AS alone
    FROM solicitud
    WHERE operacion = 'insert_sugerencia'
), judged AS (
    SELECT *, if(id_solicitud > min(id_solicitud) FILTER (alone = 'ok') OVER (PARTITION BY id_rutina_ejercicio),
                 'already_pending', alone) AS outcome
    FROM checked
)
SELECT id_solicitud, outcome,
       if(outcome = 'ok', row_number() OVER (PARTITION BY outcome ORDER BY id_solicitud), NULL)
           + (SELECT coalesce(max(id_sugerencia), 0) FROM sugerencia_progresion) AS new_id,
       if(outcome = 'ok', recibida_en::DATE, NULL) AS fecha_sugerencia
FROM judged
