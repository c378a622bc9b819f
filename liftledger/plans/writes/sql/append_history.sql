WITH checked AS (
    SELECT DISTINCT id_solicitud, id_sugerencia, recibida_en,
           CASE WHEN NOT EXISTS (FROM sugerencia_progresion WHERE id_sugerencia = request.id_sugerencia)
                    THEN 'not_found'
                WHEN id_sugerencia IN (SELECT id_sugerencia FROM historial_progresion) THEN 'duplicate'
                WHEN accion BETWEEN 1 AND 3 AND peso >= 0 AND peso_nuevo >= 0 AND coalesce(length(texto), 0) <= 300
                    THEN 'ok'
                ELSE 'constraint' END AS alone
    FROM solicitud AS request
    WHERE operacion = 'insert_historial'
), judged AS (
    SELECT *, if(id_solicitud > min(id_solicitud) FILTER (alone = 'ok') OVER (PARTITION BY id_sugerencia),
                 'duplicate', alone) AS outcome
    FROM checked
)
SELECT id_solicitud, outcome,
       if(outcome = 'ok', row_number() OVER (PARTITION BY outcome ORDER BY id_solicitud), NULL)
           + (SELECT coalesce(max(id_historial), 0) FROM historial_progresion) AS new_id,
       if(outcome = 'ok', recibida_en::DATE, NULL) AS fecha_resolucion
FROM judged
