WITH filed AS (
    SELECT true AS is_session, date_trunc('month', fecha)::DATE AS month, id_alumno, NULL AS volume,
           id_sesion NOT IN (SELECT id_sesion FROM registro_ejercicio) AS is_empty,
           concat_ws('|', id_sesion, id_alumno, id_estado_sesion, fecha,
                     coalesce(comentarios_generales, '<null>')) AS line
    FROM sesion_entrenamiento
    UNION ALL
    SELECT false, date_trunc('month', fecha)::DATE, NULL,
           (series_realizadas::BIGINT * repeticiones_realizadas)::DECIMAL(30, 0) * peso_utilizado, false,
           concat_ws('|', id_registro, id_sesion, id_rutina_ejercicio, series_realizadas, repeticiones_realizadas,
                     peso_utilizado, rir_promedio, coalesce(observaciones, '<null>'))
    FROM registro_ejercicio LEFT JOIN sesion_entrenamiento USING (id_sesion)
), summed AS (
    -- CRC-32 bit by bit: each byte is followed by seven further shifts. The constant is the reversed IEEE polynomial.
    SELECT *, xor(4294967295, list_reduce(
        flatten([[('0x' || byte)::BIGINT, 0, 0, 0, 0, 0, 0, 0] FOR byte IN regexp_extract_all(hex(line), '..')]),
        lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 3988292384), 4294967295)) AS crc
    FROM filed
)
SELECT month, count(*) FILTER (is_session) AS n_sessions, count(*) FILTER (is_empty) AS n_empty_sessions,
       count(DISTINCT id_alumno) AS n_trainees, count(*) FILTER (NOT is_session) AS n_records,
       coalesce(sum(volume), 0)::DECIMAL(38, 2) AS volume_kg,
       coalesce(sum(crc) FILTER (is_session), 0)::DECIMAL(38, 0) AS sessions_checksum,
       coalesce(sum(crc) FILTER (NOT is_session), 0)::DECIMAL(38, 0) AS records_checksum
FROM summed
GROUP BY month
