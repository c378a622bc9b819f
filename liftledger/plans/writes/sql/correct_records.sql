WITH deletions AS (
    SELECT id_registro, min(id_solicitud) AS deleted_by FROM solicitud WHERE operacion = 'delete_registro' GROUP BY ALL
), stored AS (
    FROM registro_ejercicio LEFT JOIN deletions USING (id_registro)
), added AS (
    SELECT DISTINCT ON (id_sesion, id_rutina_ejercicio) *
    FROM solicitud AS request
    WHERE operacion = 'insert_registro'
      AND series >= 0 AND repeticiones >= 0 AND peso >= 0 AND rir BETWEEN 0 AND 10 AND coalesce(length(texto), 0) <= 250
      AND id_sesion IN (SELECT id_sesion FROM sesion_entrenamiento)
      AND id_rutina_ejercicio IN (SELECT id_rutina_ejercicio FROM rutina_ejercicio)
      AND NOT EXISTS (FROM stored
                      WHERE id_sesion = request.id_sesion AND id_rutina_ejercicio = request.id_rutina_ejercicio
                        AND (deleted_by IS NULL OR deleted_by > id_solicitud))
    ORDER BY id_solicitud
)
SELECT * EXCLUDE (deleted_by) FROM stored WHERE deleted_by IS NULL
UNION ALL
SELECT (SELECT coalesce(max(id_registro), 0) FROM stored) + row_number() OVER (ORDER BY id_solicitud),
       id_sesion, id_rutina_ejercicio, series, repeticiones, peso, rir, texto
FROM added
