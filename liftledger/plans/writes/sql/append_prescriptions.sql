WITH checked AS (
    SELECT DISTINCT id_solicitud, id_rutina, id_ejercicio,
           CASE WHEN NOT EXISTS (FROM rutina WHERE id_rutina = request.id_rutina AND id_estado_rutina = 1)
                    THEN 'routine_not_active'
                WHEN id_ejercicio IN (SELECT id_ejercicio FROM rutina_ejercicio WHERE id_rutina = request.id_rutina)
                    THEN 'duplicate'
                WHEN least(series, repeticiones) <= 0 THEN 'bad_targets'
                WHEN peso < 0 THEN 'negative_weight'
                WHEN rir NOT BETWEEN 0 AND 10 THEN 'bad_rir'
                WHEN id_ejercicio IN (SELECT id_ejercicio FROM ejercicio)
                     AND list_count([series, repeticiones, peso, rir]) = 4
                     AND coalesce(length(texto), 0) <= 250 THEN 'ok'
                ELSE 'constraint' END AS alone
    FROM solicitud AS request
    WHERE operacion = 'insert_prescripcion'
), judged AS (
    SELECT *, if(id_solicitud > min(id_solicitud) FILTER (alone = 'ok') OVER (PARTITION BY id_rutina, id_ejercicio),
                 'duplicate', alone) AS outcome
    FROM checked
)
SELECT id_solicitud, outcome,
       if(outcome = 'ok', row_number() OVER (PARTITION BY outcome ORDER BY id_solicitud), NULL)
           + (SELECT coalesce(max(id_rutina_ejercicio), 0) FROM rutina_ejercicio) AS new_id
FROM judged
