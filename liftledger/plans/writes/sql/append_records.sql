WITH checked AS (
    SELECT DISTINCT id_solicitud, id_sesion, id_rutina_ejercicio,
           CASE WHEN id_rutina_ejercicio IN (SELECT id_rutina_ejercicio FROM registro_ejercicio
                                             WHERE id_sesion = request.id_sesion) THEN 'duplicate'
                WHEN least(series, repeticiones, peso) < 0 THEN 'negative_value'
                WHEN rir NOT BETWEEN 0 AND 10 THEN 'bad_rir'
                WHEN id_sesion IN (SELECT id_sesion FROM sesion_entrenamiento)
                     AND id_rutina_ejercicio IN (SELECT id_rutina_ejercicio FROM rutina_ejercicio)
                     AND list_count([series, repeticiones, peso, rir]) = 4
                     AND coalesce(length(texto), 0) <= 250 THEN 'ok'
                ELSE 'constraint' END AS alone
    FROM solicitud AS request
    WHERE operacion = 'insert_registro'
), judged AS (
    SELECT *, if(id_solicitud > min(id_solicitud) FILTER (alone = 'ok') OVER same_pair, 'duplicate', alone) AS outcome
    FROM checked
    WINDOW same_pair AS (PARTITION BY id_sesion, id_rutina_ejercicio)
)
SELECT id_solicitud, outcome,
       if(outcome = 'ok', row_number() OVER (PARTITION BY outcome ORDER BY id_solicitud), NULL)
           + (SELECT coalesce(max(id_registro), 0) FROM registro_ejercicio) AS new_id
FROM judged
