WITH requests AS (
    SELECT DISTINCT id_solicitud, id_alumno, estado, (estado IN (1, 2, 3)) IS TRUE AS ok
    FROM solicitud
    WHERE operacion = 'update_estado_alumno'
)
SELECT id_alumno, trainee.id_estado_alumno AS state_before,
       coalesce(arg_max(estado, id_solicitud) FILTER (ok), state_before) AS id_estado_alumno,
       count(*) FILTER (ok) AS n_applied, count(*) FILTER (NOT ok) AS n_rejected
FROM alumno AS trainee LEFT JOIN requests USING (id_alumno)
GROUP BY id_alumno, state_before
