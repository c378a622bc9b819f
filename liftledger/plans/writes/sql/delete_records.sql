WITH requests AS (
    SELECT DISTINCT id_solicitud, id_registro, id_solicitud = min(id_solicitud) OVER (PARTITION BY id_registro) AS leads
    FROM solicitud
    WHERE operacion = 'delete_registro'
)
SELECT id_solicitud, requests.id_registro, if(record.id_registro IS NULL, 'not_found', 'ok') AS outcome,
       id_sesion, id_rutina_ejercicio
FROM requests LEFT JOIN registro_ejercicio AS record ON record.id_registro = if(leads, requests.id_registro, NULL)
