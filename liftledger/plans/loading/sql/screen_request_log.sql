WITH needs (operacion, required) AS (
    VALUES ('insert_objetivo', ['nombre']),
           ('insert_nivel', ['nombre', 'porcentaje']),
           ('update_nivel', ['id_nivel_alumno']),
           ('insert_ejercicio', ['nombre', 'grupo_muscular', 'tipo_ejercicio']),
           ('update_ejercicio', ['id_ejercicio']),
           ('insert_coach', ['nombre', 'apellido', 'email']),
           ('update_coach', ['id_coach']),
           ('insert_alumno', ['id_coach', 'id_nivel_alumno', 'nombre', 'apellido', 'email']),
           ('update_estado_alumno', ['id_alumno', 'estado']),
           ('insert_rutina', ['id_alumno', 'nombre', 'fecha']),
           ('update_rutina', ['id_rutina']),
           ('insert_prescripcion', ['id_rutina', 'id_ejercicio', 'series', 'repeticiones', 'peso', 'rir']),
           ('update_peso', ['id_rutina_ejercicio', 'peso']),
           ('insert_sesion', ['id_alumno', 'fecha']),
           ('update_estado_sesion', ['id_sesion', 'estado']),
           ('insert_registro', ['id_sesion', 'id_rutina_ejercicio', 'series', 'repeticiones', 'peso', 'rir']),
           ('delete_registro', ['id_registro']),
           ('insert_sugerencia', ['id_rutina_ejercicio', 'peso', 'peso_nuevo', 'porcentaje', 'texto']),
           ('resolver_sugerencia', ['id_sugerencia', 'estado']),
           ('insert_historial', ['id_sugerencia', 'accion', 'peso', 'peso_nuevo'])
), given AS (
    SELECT id_solicitud, list(name) AS names
    FROM (UNPIVOT solicitud ON COLUMNS(* EXCLUDE (id_solicitud))::TEXT INTO NAME name VALUE content)
    GROUP BY ALL
), requests AS (
    SELECT id_solicitud, operacion, list_filter(required, lambda name: NOT list_contains(names, name)) AS absent,
           count(*) AS deliveries
    FROM solicitud JOIN given USING (id_solicitud) LEFT JOIN needs USING (operacion)
    GROUP BY ALL
)
SELECT id_solicitud, operacion, deliveries,
       CASE WHEN absent IS NULL THEN 'unknown_operation' WHEN len(absent) > 0 THEN 'missing_argument' ELSE 'ok' END
           AS status,
       CASE WHEN len(absent) > 0 THEN array_to_string(absent, ',') END AS missing
FROM requests
