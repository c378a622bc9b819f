WITH checked AS (
    SELECT DISTINCT id_solicitud, lower(rtrim(email, ' ')) AS key, coalesce(fecha, recibida_en::DATE) AS day,
           CASE WHEN NOT EXISTS (FROM coach WHERE id_coach = request.id_coach AND id_estado_coach = 1)
                    THEN 'coach_not_active'
                WHEN key IN (SELECT lower(rtrim(email, ' ')) FROM alumno) THEN 'duplicate'
                WHEN id_nivel_alumno IN (SELECT id_nivel_alumno FROM nivel_alumno)
                     AND (id_objetivo_entrenamiento IS NULL
                          OR id_objetivo_entrenamiento IN (SELECT #1 FROM objetivo_entrenamiento))
                     AND length(nombre) <= 80 AND length(apellido) <= 80 AND length(email) <= 120 THEN 'ok'
                ELSE 'constraint' END AS alone
    FROM solicitud AS request
    WHERE operacion = 'insert_alumno'
), judged AS (
    SELECT *, if(alone <> 'coach_not_active'
                 AND id_solicitud > min(id_solicitud) FILTER (alone = 'ok') OVER (PARTITION BY key),
                 'duplicate', alone) AS outcome
    FROM checked
)
SELECT id_solicitud, outcome,
       if(outcome = 'ok', row_number() OVER (PARTITION BY outcome ORDER BY id_solicitud), NULL)
           + (SELECT coalesce(max(id_alumno), 0) FROM alumno) AS new_id,
       if(outcome = 'ok', day, NULL) AS fecha_alta
FROM judged
