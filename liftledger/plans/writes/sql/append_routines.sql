WITH checked AS (
    SELECT DISTINCT id_solicitud, id_alumno,
           CASE WHEN NOT EXISTS (FROM alumno WHERE id_alumno = request.id_alumno AND id_estado_alumno = 1)
                    THEN 'trainee_not_active'
                WHEN id_alumno IN (SELECT id_alumno FROM rutina WHERE id_estado_rutina = 1) THEN 'has_active_routine'
                WHEN length(nombre) <= 100 AND fecha IS NOT NULL
                     AND (id_objetivo_entrenamiento IS NULL
                          OR id_objetivo_entrenamiento IN (SELECT #1 FROM objetivo_entrenamiento))
                     AND NOT EXISTS (FROM rutina WHERE id_alumno = request.id_alumno AND fecha_inicio = request.fecha
                                     AND lower(rtrim(nombre, ' ')) = lower(rtrim(request.nombre, ' '))) THEN 'ok'
                ELSE 'constraint' END AS alone
    FROM solicitud AS request
    WHERE operacion = 'insert_rutina'
), judged AS (
    SELECT *, if(id_solicitud > min(id_solicitud) FILTER (alone = 'ok') OVER (PARTITION BY id_alumno),
                 'has_active_routine', alone) AS outcome
    FROM checked
)
SELECT id_solicitud, outcome,
       if(outcome = 'ok', row_number() OVER (PARTITION BY outcome ORDER BY id_solicitud), NULL)
           + (SELECT coalesce(max(id_rutina), 0) FROM rutina) AS new_id
FROM judged
