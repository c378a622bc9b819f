SELECT DISTINCT id_solicitud, id_lote, id_alumno, coalesce(id_estado_alumno, 1) <> 1 AS offender,
       NOT bool_or(offender) OVER (PARTITION BY id_lote) AS passed
FROM solicitud LEFT JOIN alumno USING (id_alumno)
WHERE operacion = 'insert_sesion'
