WITH requests AS (
    SELECT DISTINCT id_solicitud, id_sesion, estado, texto,
           (estado IN (1, 2, 3) AND coalesce(length(texto), 0) <= 300) IS TRUE AS ok
    FROM solicitud
    WHERE operacion = 'update_estado_sesion'
)
SELECT id_sesion, id_alumno,
       coalesce(arg_max(estado, id_solicitud) FILTER (ok), session.id_estado_sesion) AS id_estado_sesion, fecha,
       coalesce(arg_max(texto, id_solicitud) FILTER (ok), session.comentarios_generales) AS comentarios_generales,
       count(*) FILTER (ok) AS n_applied, count(*) FILTER (NOT ok) AS n_rejected
FROM sesion_entrenamiento AS session LEFT JOIN requests USING (id_sesion)
GROUP BY id_sesion, id_alumno, session.id_estado_sesion, fecha, session.comentarios_generales
