WITH requests AS (
    SELECT DISTINCT * FROM solicitud
    WHERE operacion IN ('insert_sesion', 'update_estado_sesion', 'insert_registro', 'delete_registro')
), new_sessions AS (
    SELECT DISTINCT ON (id_alumno, fecha) *
    FROM requests ANTI JOIN sesion_entrenamiento USING (id_alumno, fecha)
    WHERE operacion = 'insert_sesion' AND fecha IS NOT NULL AND coalesce(estado, 1) BETWEEN 1 AND 3
      AND coalesce(length(texto), 0) <= 300 AND id_alumno IN (SELECT id_alumno FROM alumno WHERE id_estado_alumno = 1)
    ORDER BY id_solicitud
), updates AS (
    SELECT id_solicitud, id_sesion, estado,
           last_value(texto IGNORE NULLS) OVER (PARTITION BY id_sesion ORDER BY id_solicitud) AS texto
    FROM requests
    WHERE operacion = 'update_estado_sesion' AND estado BETWEEN 1 AND 3 AND coalesce(length(texto), 0) <= 300
), records AS (
    FROM registro_ejercicio LEFT JOIN (
        SELECT id_registro, min(id_solicitud) AS deleted_by FROM requests WHERE operacion = 'delete_registro' GROUP BY 1
    ) USING (id_registro)
), new_records AS (
    SELECT DISTINCT ON (id_sesion, id_rutina_ejercicio) *
    FROM requests AS request
    WHERE operacion = 'insert_registro'
      AND series >= 0 AND repeticiones >= 0 AND peso >= 0 AND rir BETWEEN 0 AND 10 AND coalesce(length(texto), 0) <= 250
      AND id_sesion IN (SELECT id_sesion FROM sesion_entrenamiento)
      AND id_rutina_ejercicio IN (SELECT id_rutina_ejercicio FROM rutina_ejercicio)
      AND NOT EXISTS (FROM records
                      WHERE id_sesion = request.id_sesion AND id_rutina_ejercicio = request.id_rutina_ejercicio
                        AND (deleted_by IS NULL OR deleted_by > id_solicitud))
    ORDER BY id_solicitud
), images (table_name, row_id, since, content) AS (
    -- Each state that a row is ever in, with the request that leads to it. A deleted row has no content.
    SELECT 'sesion_entrenamiento', id_sesion, NULL::BIGINT,
           concat_ws('|', id_alumno, id_estado_sesion, fecha, coalesce(comentarios_generales, '<null>'))
    FROM sesion_entrenamiento
    UNION ALL
    SELECT 'sesion_entrenamiento', id_sesion, id_solicitud,
           concat_ws('|', id_alumno, estado, fecha, coalesce(texto, comentarios_generales, '<null>'))
    FROM sesion_entrenamiento JOIN updates USING (id_sesion)
    UNION ALL
    SELECT 'sesion_entrenamiento',
           (SELECT coalesce(max(id_sesion), 0) FROM sesion_entrenamiento) + row_number() OVER (ORDER BY id_solicitud),
           id_solicitud, concat_ws('|', id_alumno, coalesce(estado, 1), fecha, coalesce(texto, '<null>'))
    FROM new_sessions
    UNION ALL
    SELECT 'registro_ejercicio', id_registro, NULL,
           concat_ws('|', id_sesion, id_rutina_ejercicio, series_realizadas, repeticiones_realizadas, peso_utilizado,
                     rir_promedio, coalesce(observaciones, '<null>'))
    FROM records
    UNION ALL
    SELECT 'registro_ejercicio', id_registro, deleted_by, NULL FROM records WHERE deleted_by IS NOT NULL
    UNION ALL
    SELECT 'registro_ejercicio',
           (SELECT coalesce(max(id_registro), 0) FROM records) + row_number() OVER (ORDER BY id_solicitud), id_solicitud,
           concat_ws('|', id_sesion, id_rutina_ejercicio, series, repeticiones, peso, rir, coalesce(texto, '<null>'))
    FROM new_records
    UNION ALL
    SELECT unnest(['sesion_entrenamiento', 'registro_ejercicio']), NULL, NULL, NULL
), summed AS MATERIALIZED (
    -- CRC-32 bit by bit: each byte is followed by seven further shifts. The constant is the reversed IEEE polynomial.
    SELECT * REPLACE (coalesce(since::HUGEINT, -(1::HUGEINT << 64)) AS since), xor(4294967295, list_reduce(
        flatten([[('0x' || byte)::BIGINT, 0, 0, 0, 0, 0, 0, 0]
                 FOR byte IN regexp_extract_all(hex(row_id || '|' || content), '..')]),
        lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 3988292384), 4294967295)) AS crc
    FROM images
), days AS (
    SELECT recibida_en::DATE AS version_date, max(max(id_solicitud)) OVER (ORDER BY version_date) AS reached
    FROM requests
    GROUP BY version_date
), states AS (
    SELECT version_date, table_name, arg_max_null(content, since) FILTER (since <= earlier) AS before,
           arg_max_null(content, since) AS after, arg_max_null(crc, since) AS crc
    FROM (SELECT *, lag(reached::HUGEINT, 1, -(1::HUGEINT << 64)) OVER (ORDER BY version_date) AS earlier FROM days)
    JOIN summed ON since <= reached
    GROUP BY version_date, table_name, row_id
)
SELECT version_date, table_name, count(after) FILTER (before IS NULL) AS n_inserted,
       count(*) FILTER (before <> after) AS n_updated, count(before) FILTER (after IS NULL) AS n_deleted,
       count(after) AS n_rows, coalesce(sum(crc), 0)::DECIMAL(38, 0) AS checksum
FROM states
GROUP BY version_date, table_name
