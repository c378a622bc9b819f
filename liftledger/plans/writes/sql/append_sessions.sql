WITH checked AS (
    SELECT DISTINCT id_solicitud, id_alumno, fecha, coalesce(estado, 1)::SMALLINT AS state,
           CASE WHEN fecha IN (SELECT fecha FROM sesion_entrenamiento WHERE id_alumno = request.id_alumno)
                    THEN 'duplicate'
                WHEN id_estado_alumno IS NULL OR fecha IS NULL OR estado NOT BETWEEN 1 AND 3 OR length(texto) > 300
                    THEN 'constraint'
                WHEN id_estado_alumno <> 1 THEN 'trainee_not_active'
                ELSE 'ok' END AS alone
    FROM solicitud AS request LEFT JOIN alumno USING (id_alumno)
    WHERE operacion = 'insert_sesion'
), judged AS (
    SELECT *, if(id_solicitud > min(id_solicitud) FILTER (alone = 'ok') OVER (PARTITION BY id_alumno, fecha),
                 'duplicate', alone) AS outcome
    FROM checked
)
SELECT id_solicitud, outcome,
       if(outcome = 'ok', row_number() OVER (PARTITION BY outcome ORDER BY id_solicitud), NULL)
           + (SELECT coalesce(max(id_sesion), 0) FROM sesion_entrenamiento) AS new_id,
       if(outcome = 'ok', state, NULL) AS id_estado_sesion
FROM judged
